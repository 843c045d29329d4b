SELECT * FROM dim_entity_by_jurisdiction

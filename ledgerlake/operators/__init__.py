"""DataFrame operators: cleaning, facts, the entity dimension, the calendar, quality rules."""

"""Compression of vectors to short codes, with codebooks fitted by bounded k-means.

Each vector is cut into parts, and each part is replaced by the number of the
nearest entry of its codebook. Fitting moves the entries round by round. Most
parts keep their entry, and two bounds prove it without measuring distances
again: the distance to the own entry and the distance to the next nearest one,
each with the round in which it was measured. All codebooks so far are kept, so
a bound of an earlier round is corrected by how far the entry really is from
where it stood then. That is the norm of the sum of its steps, which is never
more, and mostly less, than the sum of their norms.

All components are integers, so sums and distances are exact and the result does
not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read_table, remove_saved, save_table

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
ROUNDING = 1e-9

STATE = "vec_id long, label int, state binary, shift array<long>"


def state_type(width: int) -> np.dtype:
    """What is kept of each vector between rounds."""
    return np.dtype([
        ("values", "<i4", (PARTS, width)), ("entry", "u1", PARTS),
        ("own", "<f8", PARTS), ("own_round", "u1", PARTS),
        ("next", "<f8", PARTS), ("next_round", "u1", PARTS),
    ])


def squares(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    return ((values.astype(np.int64) - entries) ** 2).sum(-1)


def scale_rows(vectors: np.ndarray) -> np.ndarray:
    """The first state of a batch of vectors: their integer components, and nothing known of distances."""
    width = vectors.shape[1] // PARTS
    state = np.zeros(len(vectors), state_type(width))
    state["values"] = np.floor(vectors.astype(float) * SCALE).reshape(-1, PARTS, width)
    state["own"] = np.inf
    return state


def move_to_nearest(state: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, int]:
    """Give each part its nearest entry in the last codebook of ``history`` (round, part, entry, component).

    Changes ``state``. Returns what the changes add to each entry's sum of
    components and to its count, and how many parts were fully compared.
    """
    now, book = len(history) - 1, history[-1]
    entries = book.shape[1]
    moved = np.sqrt(squares(history, book))
    shift = np.zeros((PARTS, entries, book.shape[2] + 1), np.int64)
    rescans = 0
    for part in range(PARTS):
        entry = state["entry"][:, part].astype(np.int64)
        own, following = state["own"][:, part], state["next"][:, part]
        own_round, next_round = state["own_round"][:, part], state["next_round"][:, part]
        # The farthest that any other entry has come since each round.
        others = np.stack([np.delete(moved[:, part], k, 1).max(1, initial=0) for k in range(entries)], 1)
        least = following - others[next_round, entry]
        open_rows = np.flatnonzero(~(least - own - moved[own_round, part, entry] > ROUNDING * following))

        # The true distance to the own entry may settle it before all entries are compared.
        own[open_rows] = np.sqrt(squares(state["values"][open_rows, part], book[part, entry[open_rows]]))
        own_round[open_rows] = now
        open_rows = open_rows[~(least[open_rows] - own[open_rows] > ROUNDING * following[open_rows])]
        rescans += len(open_rows)

        values = state["values"][open_rows, part]
        distances = np.sqrt(far := squares(values[:, None], book[part]))
        nearest = far.argmin(1)  # the first of equals
        rows = np.arange(len(open_rows))
        own[open_rows] = distances[rows, nearest]
        distances[rows, nearest] = np.inf
        following[open_rows], next_round[open_rows] = distances.min(1), now
        state["entry"][open_rows, part] = nearest

        changed = (nearest != entry[open_rows]) | (now == 0)
        counted = np.column_stack([values, np.ones(len(values), np.int64)])[changed]
        np.add.at(shift[part], nearest[changed], counted)
        if now:
            np.subtract.at(shift[part], entry[open_rows][changed], counted)
    return shift, rescans


def packed(state: np.ndarray) -> pa.Array:
    """One binary value for each vector's state."""
    size = state.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(size), len(state), [None, pa.py_buffer(state.tobytes())]).cast(pa.binary())


def unpacked(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), state_type(width)).copy()


def assign_all(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """One round over all vectors: their new state, and a row for each batch with its shift of the sums."""
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int32()), ("state", pa.binary()), ("shift", pa.list_(pa.int64()))])
    width = history.shape[3]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels, column = batch.columns
            if len(history) == 1:
                state = scale_rows(column.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1))
            else:
                state = unpacked(column, width)
            shift, _ = move_to_nearest(state, history)
            yield pa.RecordBatch.from_arrays([ids, labels, packed(state), pa.nulls(len(ids), schema.types[3])], schema=schema)
            yield pa.RecordBatch.from_pylist([{"shift": shift.ravel().tolist()}], schema=schema)

    return rows.mapInArrow(work, STATE)


def total_shift(state: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all batches' shifts; as many numbers as the codebooks have, whatever the input."""
    sums = state.where("shift IS NOT NULL").select(F.posexplode("shift")).groupBy("pos").agg(F.sum("col").alias("n"))
    total = np.zeros(int(np.prod(shape)), np.int64)
    for pos, n in sums.collect():
        total[pos] = n
    return total.reshape(shape)


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The rows to encode, and the first codebook: the parts of the vectors with the least ids."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is greater than infinity
    kept = vectors.select("vec_id", "label", "embedding").where(finite & (F.size("embedding") > 0))
    first = [row["embedding"] for row in kept.orderBy("vec_id", "embedding").limit(ENTRIES).collect()]
    if not first:
        return kept, np.zeros((PARTS, 0, 0), np.int64)
    if len(first[0]) % PARTS:
        raise ValueError(f"vectors of {len(first[0])} components do not divide into {PARTS} parts")
    kept = kept.where(F.size("embedding") == len(first[0]))
    values = scale_rows(np.array([row for row in first if len(row) == len(first[0])]))["values"]
    return kept, values.transpose(1, 0, 2).astype(np.int64)


def encode_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    ``vectors`` has vec_id, embedding and label. Rows are left out if their
    vector is null or empty, holds a null or non-finite component, or has
    another length than the vector with the least vec_id. Repeated rows are
    encoded each. Of equally near entries the first is taken; entries that no
    part uses stay as they are. Components may reach 100,000 either way, beyond
    which squared distances do not fit a long. The result has ``vec_id``,
    ``label``, ``code`` (two hexadecimal digits for each part) and ``error``, the
    squared distance between the vector and what its code stands for. An empty
    table gives no rows and empty codebooks.
    """
    rows, book = usable_vectors(vectors)
    if not book.size:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), book
    sums = np.zeros((*book.shape[:2], book.shape[2] + 1), np.int64)
    history, state = book[None], None
    for _ in range(ROUNDS):
        before, state = state, save_table(assign_all(rows, history))
        sums += total_shift(state, sums.shape)
        counts = sums[..., -1:]
        book = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), book)
        history = np.concatenate([history, book[None]])
        rows = state.where("state IS NOT NULL").select("vec_id", "label", "state")
        if before is not None:
            remove_saved(before)
    codes = save_table(final_codes(rows, history))
    remove_saved(state)
    return codes, book


def final_codes(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """Assign all parts to the last codebook and measure the remaining distances."""
    book, width = history[-1], history.shape[3]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = unpacked(batch.column(2), width)
            move_to_nearest(state, history)
            error = squares(state["values"], book[np.arange(PARTS), state["entry"]]).sum(1)
            codes = [entry.tobytes().hex() for entry in state["entry"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    return rows.mapInArrow(work, "vec_id long, label int, code string, error long")


def digest_codebooks(book: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, and the error of all vectors with its label."""
    codes, book = encode_vectors(read_table(spark, folder, "embeddings"))
    # Written first, so that the join below shuffles plain rows and a very common label can be split.
    totals = save_table(codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "total_of"))
    return codes.join(totals, codes["label"].eqNullSafe(totals["total_of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest_codebooks(book)).alias("codebooks_sha256")
    )

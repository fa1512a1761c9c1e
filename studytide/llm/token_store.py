"""Token ids stored as raw binary shards, with constant-time lookup by document key.

    tokens/000000.bin   raw little-endian ids; concatenating the shards gives the corpus in ascending doc_id order
    index/000000.mph    a minimal perfect hash of one partition of the keys, then one ``INDEX_ENTRY_DTYPE`` per slot
    keys/               Parquet table of keys and lengths, for listing the store
    manifest.json       commit marker, written last; a store without it is incomplete

A key is the string ``<doc_id>/<copy>``, where ``copy`` numbers the rows that share a doc_id from 0. Its CRC-32 selects
the index file, and its XXH64 is both the input to the perfect hash and the fingerprint used to reject unknown keys.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studytide.llm.arrays import Lists, iter_slices_by_size, prefix_sums
from studytide.llm.perfect_hash import PerfectHash
from studytide.llm.storage import map_file, open_buffered, open_random_access, publish
from studytide.llm.text import iter_text_chunks
from studytide.llm.tokenizing import Encoder
from studytide.operators.joins import attach_summary
from studytide.operators.ranking import with_running_total, with_unique_id
from studytide.session import estimate_task_count
from studytide.sources.files import Folder, materialize

INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)

_MANIFEST = "manifest.json"
_SORT_COLUMNS = ("doc_id", "size", "text_hash")
_XXH64_SEED = 42  # Matches the seed of Spark's xxhash64
_MIN_SHARD_BYTES = 2**21
_READ_TOKENS = 2**19


@dataclass(frozen=True)
class TokenStore:
    """A handle to a committed store. It needs no Spark session, so training data loaders can use it too."""

    path: str
    id_type: str
    end_id: int
    shards: int
    index_files: int

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        with open_random_access(f"{path}/{_MANIFEST}") as manifest:
            return cls(path, **json.loads(manifest.read()))

    def shard_file(self, shard_id: int) -> str:
        return f"{self.path}/tokens/{shard_id:06d}.bin"

    def index_file(self, file_id: int) -> str:
        return f"{self.path}/index/{file_id:06d}.mph"

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including ``end_id``, or None if the key is not found."""
        key = f"{'' if doc_id is None else doc_id}/{copy}".encode()
        fingerprint = np.array(
            [xxhash.xxh64_intdigest(key, _XXH64_SEED)], np.uint64
        ).view(np.int64)
        _, entries = self.locate(zlib.crc32(key) % self.index_files, fingerprint)
        if not len(entries):
            return None
        (entry,), itemsize = entries, np.dtype(self.id_type).itemsize
        with open_random_access(self.shard_file(entry["shard"])) as shard:
            return np.frombuffer(
                shard.read_at(
                    int(entry["n_tokens"]) * itemsize, entry["offset"] * itemsize
                ),
                self.id_type,
            )

    def locate(
        self, file_id: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints in an index file, and return the input positions and index entries of the matches."""
        index = map_file(self.index_file(file_id))
        perfect_hash = PerfectHash.from_buffer(index)
        entries = np.frombuffer(index[perfect_hash.byte_size() :], INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(fingerprints)
        match_idx = np.flatnonzero(slots >= 0)
        match_idx = match_idx[
            entries["fingerprint"][slots[match_idx]] == fingerprints[match_idx]
        ]
        return match_idx, entries[slots[match_idx]]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 2**27,
    index_keys: int = 2**19,
) -> TokenStore:
    """Tokenize each text of ``docs`` (doc_id, text) in full, append ``end_id``, and write a new store at ``path``.

    A null or empty text yields only ``end_id``. Rows that share a doc_id are stored consecutively as copies 0, 1 and
    so on, ordered by text length and then by hash; null ids sort first. Empty input produces an empty store. Other
    columns are ignored. Each shard covers about ``shard_bytes`` of text and is written as a stream; each index file
    holds about ``index_keys`` keys. Rows of a skewed doc_id span several shards, even if their texts are identical.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    docs = docs.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1 size",
        "xxhash64(text) text_hash",
        "text",
    )
    agg_exprs = "sum(count)", "sum(count * size)", "max((count - 1) * size)"
    n_rows, total_bytes, max_duplicate_bytes = (
        value or 0
        for value in docs.groupBy(*_SORT_COLUMNS).count().selectExpr(*agg_exprs).first()
    )
    store = TokenStore(
        path=path,
        id_type=(
            "<u2"
            if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
            < 2**16
            else "<u4"
        ),
        end_id=end_id,
        shards=estimate_task_count(spark, total_bytes, _MIN_SHARD_BYTES, shard_bytes),
        index_files=max(math.ceil(n_rows / index_keys), 1),
    )
    if max_duplicate_bytes > total_bytes / store.shards:
        docs = with_unique_id(docs, "serial")
    locations = materialize(_write_shards(docs, store, tokenizer_json), "placed")
    _with_copy_numbers(locations).write.parquet(f"{path}/keys")
    _write_index(spark.read.parquet(f"{path}/keys"), store)
    manifest = {name: value for name, value in asdict(store).items() if name != "path"}
    Folder(spark, path).create_text(_MANIFEST, json.dumps(manifest))
    return store


def read_tokens(
    spark: SparkSession,
    store: TokenStore,
    keys: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Look up ``keys`` (doc_id, copy) in the index and return (doc_id, copy, start, n_tokens, ids).

    All documents are read by default. ``start`` is the document's token offset in the corpus. Unknown keys are
    dropped. ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """

    def lookup_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, lookup_keys in _iter_sorted_groups(batches, "index_file"):
            match_idx, entries = store.locate(
                file_id, lookup_keys["fingerprint"].to_numpy()
            )
            location_cols = {
                name: entries[name].astype(np.int64)
                for name in ("shard", "offset", "start", "n_tokens")
            }
            yield pa.record_batch(
                {name: lookup_keys[name].take(match_idx) for name in ("doc_id", "copy")}
                | location_cols
            )

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        itemsize = np.dtype(store.id_type).itemsize
        for shard_id, locations in _iter_sorted_groups(batches, "shard"):
            offsets = locations["offset"].to_numpy()
            token_counts = locations["n_tokens"].to_numpy()
            with open_buffered(store.shard_file(shard_id)) as shard:
                for chunk in iter_slices_by_size(token_counts, _READ_TOKENS):
                    payload = bytearray()
                    for offset, n_tokens in zip(
                        offsets[chunk].tolist(), token_counts[chunk].tolist()
                    ):
                        shard.seek(offset * itemsize)
                        payload += shard.read(n_tokens * itemsize)
                    if len(payload) != token_counts[chunk].sum() * itemsize:
                        raise OSError(
                            f"{store.shard_file(shard_id)} is shorter than its index says"
                        )
                    ids = _build_token_id_array(
                        np.frombuffer(payload, store.id_type),
                        token_counts[chunk],
                        packed,
                    )
                    yield locations[chunk].drop_columns(
                        ["shard", "offset"]
                    ).append_column("ids", ids)

    keys = (spark.read.parquet(f"{store.path}/keys") if keys is None else keys).select(
        "doc_id", "copy"
    )
    key_schema = keys.schema.toNullable().toDDL()
    lookup_keys = (
        _with_hashes(keys, store)
        .hint("rebalance", "index_file")
        .sortWithinPartitions("index_file")
    )
    locations = lookup_keys.mapInArrow(
        lookup_locations,
        f"{key_schema}, shard long, offset long, start long, n_tokens long",
    )
    # Small input rows expand into large payloads in this stage, so set the partition count explicitly.
    partitioned = locations.repartition(
        store.shards, "shard", F.expr(f"offset div {_READ_TOKENS}")
    )
    output_schema = f"{key_schema}, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
        fetch_tokens, output_schema
    )


def _build_token_id_array(
    ids: np.ndarray, token_counts: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return Lists(ids.astype(np.int32), prefix_sums(token_counts)).to_arrow()
    buffers = (
        None,
        pa.py_buffer((prefix_sums(token_counts) * 4).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    )
    return pa.Array.from_buffers(pa.binary(), len(token_counts), buffers)


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (key, rows) for each group within each batch. Batches must be sorted by ``key_col``."""
    for batch in batches:
        for key, start, count in zip(
            *np.unique(batch[key_col].to_numpy(), return_index=True, return_counts=True)
        ):
            yield int(key), batch.slice(start, count)


def _with_hashes(keys: DataFrame, store: TokenStore) -> DataFrame:
    key = F.expr(
        "concat(coalesce(string(doc_id), ''), '/', coalesce(string(copy), ''))"
    )
    return keys.withColumns(
        {"fingerprint": F.xxhash64(key), "index_file": F.crc32(key) % store.index_files}
    )


def _write_shards(docs: DataFrame, store: TokenStore, tokenizer_json: str) -> DataFrame:
    """Range-partition by all columns but ``text``, write one shard per partition, and return the document locations."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        encoder = Encoder(tokenizer_json)
        tokens_written = 0
        with publish(store.shard_file(shard_id)) as stream:
            for batch in batches:
                token_counts = []
                for ids in map(encoder.encode, iter_text_chunks(batch["text"])):
                    stream.write(
                        np.insert(
                            ids.values.astype(store.id_type),
                            ids.bounds[1:],
                            store.end_id,
                        )
                    )
                    token_counts.append(ids.sizes + 1)
                bounds = tokens_written + prefix_sums(np.concatenate(token_counts))
                location_cols = {
                    "shard": np.full(len(batch), shard_id),
                    "offset": bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"]} | location_cols)
                tokens_written = bounds[-1]

    sort_cols = docs.drop("text").columns
    sorted_docs = docs.repartitionByRange(
        store.shards, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    key_schema = sorted_docs.select("doc_id").schema.toNullable().toDDL()
    return sorted_docs.select("doc_id", "text").mapInArrow(
        write_shard, f"{key_schema}, shard long, offset long, n_tokens long"
    )


def _with_copy_numbers(locations: DataFrame) -> DataFrame:
    """Add ``copy``, the zero-based row number within each doc_id, ordered by shard and offset."""
    numbered = with_running_total(
        locations, ["doc_id"], F.col("shard"), ["offset"], F.lit(1)
    )
    return numbered.selectExpr(
        "doc_id", "_position - 1 as copy", "shard", "offset", "n_tokens"
    )


def _write_index(keys: DataFrame, store: TokenStore) -> None:
    def write_index_file(group_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.drop_null()
        perfect_hash = PerfectHash.build(rows["fingerprint"].to_numpy())
        entries = np.empty(len(rows), INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(rows["fingerprint"].to_numpy())
        for name in INDEX_ENTRY_DTYPE.names:
            entries[name][slots] = rows[name].to_numpy()
        with publish(store.index_file(group_key[0].as_py())) as stream:
            stream.write(perfect_hash.to_bytes() + entries.tobytes())
        return pa.table({"keys": [len(rows)]})

    shard_totals = keys.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offsets = shard_totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"),
    )
    entries = attach_summary(keys, shard_offsets, ["shard"]).withColumn(
        "start", F.expr("before + offset")
    )
    entries = _with_hashes(entries, store).select(
        "index_file", *INDEX_ENTRY_DTYPE.names
    )
    # Add one placeholder row per index file so that files without keys are still written.
    placeholders = keys.sparkSession.range(store.index_files).toDF("index_file")
    entries_by_file = entries.unionByName(
        placeholders, allowMissingColumns=True
    ).groupBy("index_file")
    entries_by_file.applyInArrow(write_index_file, "keys long").write.format(
        "noop"
    ).mode("overwrite").save()

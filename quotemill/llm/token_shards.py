"""Write a corpus as token sequences in training order, for sequential and resumable reads.

The documents' tokens are concatenated into one stream and split into fixed-length sequences. A
keyed permutation assigns each sequence a slot, its position in training order. Each range of slots
forms a shard: a file of raw token ids with a fixed stride per sequence. A trainer therefore needs
only a slot number to resume.

The output directory contains the shards, a Parquet `index` of each slot's contents, and
`manifest.json`, which is written last. It must be on a file system that PyArrow can open.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.columns import let
from quotemill.llm.feistel import permute
from quotemill.llm.frames import (
    releasing_shuffles,
    stored,
    compute_stripe_offsets,
    hash_stripe,
)
from quotemill.llm.tokenizer import Tokenizer
from quotemill.session import register_pickle_by_value
from quotemill.storage.location import Location

register_pickle_by_value(__name__)

_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Manifest:
    """Metadata that a reader needs to locate any slot."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    pad_id: int
    key: str

    @classmethod
    def load(cls, path: str) -> "Manifest":
        """Load the manifest from a completed output directory."""
        with _open_input_file(f"{path}/manifest.json") as file:
            return cls(**json.loads(file.read()))

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        first_slot = shard * self.shard_sequences
        return range(
            first_slot, min(first_slot + self.shard_sequences, self.n_sequences)
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    passes: int = 2,
) -> Manifest:
    """Tokenize the documents and write shards to `path`, with the sequence order seeded by `key`.

    Every row is tokenized in full, including duplicate rows and null ids, and long documents span
    multiple sequences. A null or empty text produces only the end id. Only the stream's last
    sequence is padded, and an empty input produces no shards. The output is independent of input
    partitioning, so a retried task or job writes identical files. Raises `FileExistsError` if
    `path` already holds a completed write. Slots are written in `passes` consecutive ranges to
    reduce peak shuffle storage.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError("Lengths and the number of passes must be positive.")
    file_system, output_dir = _resolve_filesystem(path)
    if (
        file_system.get_file_info(f"{output_dir}/manifest.json").type
        != FileType.NotFound
    ):
        raise FileExistsError(f"{path} already holds token shards.")
    file_system.create_dir(output_dir)
    stream = _build_token_stream(docs, tokenizer)
    n_tokens = stream.agg(F.sum("n_tokens")).first()[0] or 0
    tokenizer_fields = (tokenizer.dtype.str, tokenizer.end_id, tokenizer.pad_id)
    manifest = Manifest(
        n_tokens, sequence_length, shard_sequences, *tokenizer_fields, key
    )
    fragments = _split_into_fragments(stream, manifest)
    shards_per_pass = max(1, -(-manifest.n_shards // passes))
    for first_shard in range(0, manifest.n_shards, shards_per_pass):
        _write_shard_range(
            fragments, range(first_shard, first_shard + shards_per_pass), path, manifest
        )
    index = Location(docs.sparkSession, path) / "index"
    if not index.exists():
        _index(fragments).write.parquet((staging := index.draft()).path)
        index.publish(staging)
    _publish(f"{path}/manifest.json", json.dumps(asdict(manifest), indent=2).encode())
    return manifest


def read_sequences(path: str, start: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from slot `start`, reading the shards sequentially."""
    manifest = Manifest.load(path)
    for shard in range(start // manifest.shard_sequences, manifest.n_shards):
        slots = manifest.slots(shard)
        with _open_input_file(_shard_path(path, shard)) as file:
            file.seek(min(max(start - slots.start, 0), len(slots)) * manifest.stride)
            while data := file.read(manifest.stride):
                yield np.frombuffer(data, manifest.dtype)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards as one row per `slot`, with its `shard`, `byte_offset` and packed `tokens`."""
    manifest = Manifest.load(path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slots = manifest.slots(shard)
            with _open_input_file(_shard_path(path, shard)) as file:
                if file.size() != len(slots) * manifest.stride:
                    raise OSError(
                        f"Shard {shard} of {path} doesn't have the manifest's size."
                    )
                for batch_slots in np.array_split(
                    slots, file.size() // _BATCH_BYTES + 1
                ):
                    tokens = pa.array(
                        [file.read(manifest.stride) for _ in batch_slots], pa.binary()
                    )
                    yield pa.record_batch({"slot": batch_slots, "tokens": tokens})

    shards = spark.range(manifest.n_shards, numPartitions=max(1, manifest.n_shards))
    return shards.mapInArrow(read_shards, "slot long, tokens binary").selectExpr(
        "slot",
        f"int(slot div {manifest.shard_sequences}) AS shard",
        f"slot % {manifest.shard_sequences} * {manifest.stride} AS byte_offset",
        "tokens",
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: each `slot` with its `sequence` (stream position), `n_tokens` and `doc_ids`."""
    return spark.read.parquet(f"{path}/index")


def _build_token_stream(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each document's `tokens` and their `start` offset in the hash-ordered token stream."""
    sort_key = F.xxhash64("doc_id", "text")
    tokens = tokenizer.token_ids("text").alias("tokens")
    encoded = docs.select(
        "doc_id", sort_key.alias("order"), hash_stripe(sort_key), tokens
    )
    encoded = encoded.selectExpr(
        "*", f"length(tokens) div {tokenizer.dtype.itemsize} AS n_tokens"
    )
    window = Window.partitionBy("stripe").orderBy("order", "doc_id")
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    encoded = stored(encoded.withColumn("end", running_total).drop("order"))
    with_offsets = encoded.join(
        compute_stripe_offsets(encoded, [], F.col("n_tokens")), "stripe"
    )
    return with_offsets.selectExpr(
        "doc_id", "tokens", "n_tokens", "base + end - n_tokens AS start"
    )


def _split_into_fragments(stream: DataFrame, manifest: Manifest) -> DataFrame:
    """Split documents at sequence boundaries into fragments with `sequence`, `offset` and `slot`."""

    @F.arrow_udf("long")
    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(
            permute(sequences.to_numpy(), manifest.n_sequences, manifest.key)
        )

    length = manifest.sequence_length
    itemsize = np.dtype(manifest.dtype).itemsize
    start = F.col("start")
    end = F.col("start") + F.col("n_tokens")
    sequence_ids = F.expr(
        f"sequence(start div {length}, (start + n_tokens - 1) div {length})"
    )

    def build_fragment(tokens: Column, sequence_id: Column) -> Column:
        fragment_start = F.greatest(start, sequence_id * length)
        n_tokens = F.least(end, (sequence_id + 1) * length) - fragment_start
        return F.struct(
            sequence_id.alias("sequence"),
            (fragment_start % length).alias("offset"),
            n_tokens.alias("n_tokens"),
            F.substring(
                tokens, (fragment_start - start) * itemsize + 1, n_tokens * itemsize
            ).alias("tokens"),
        )

    fragment_array = let(
        F.col("tokens"),
        lambda tokens: F.transform(sequence_ids, lambda n: build_fragment(tokens, n)),
    )
    fragments = stream.select("doc_id", F.inline(fragment_array))
    return fragments.withColumn("slot", assign_slots("sequence"))


def _write_shard_range(
    fragments: DataFrame, shards: range, path: str, manifest: Manifest
) -> None:
    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slots = manifest.slots(key[0].as_py())
        ids = np.full(
            (len(slots), manifest.sequence_length), manifest.pad_id, manifest.dtype
        )
        for fragment in (
            fragment for batch in batches for fragment in batch.to_pylist()
        ):
            tokens = np.frombuffer(fragment["tokens"], manifest.dtype)
            offset = fragment["offset"]
            ids[fragment["slot"] - slots.start, offset : offset + len(tokens)] = tokens
        _publish(_shard_path(path, key[0].as_py()), ids.data)
        yield pa.record_batch({"n_sequences": [len(slots)]})

    shard = F.expr(f"int(slot div {manifest.shard_sequences})").alias("shard")
    shard_fragments = fragments.select(shard, "slot", "offset", "tokens")
    shard_fragments = shard_fragments.filter(
        F.col("shard").between(shards.start, shards.stop - 1)
    )
    by_shard = shard_fragments.repartitionById(len(shards), "shard").groupBy("shard")
    with releasing_shuffles(fragments.sparkSession):
        by_shard.applyInArrow(write_shard, "n_sequences long").agg(
            F.sum("n_sequences")
        ).collect()


def _index(fragments: DataFrame) -> DataFrame:
    doc_ids = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))["doc_id"]
    by_slot = fragments.groupBy("slot", "sequence")
    return by_slot.agg(F.sum("n_tokens").alias("n_tokens"), doc_ids.alias("doc_ids"))


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:07d}.bin"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path. PyArrow requires paths with a scheme to be percent-encoded."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, file_path = _resolve_filesystem(path)
    return file_system.open_input_file(file_path)


def _publish(path: str, data: bytes | memoryview) -> None:
    """Write a file atomically, so that losing an executor leaves no partial file at `path`."""
    file_system, file_path = _resolve_filesystem(path)
    staging_path = f"{file_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(staging_path, compression=None) as file:
        file.write(data)
    file_system.move(staging_path, file_path)

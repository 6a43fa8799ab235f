"""Token files: a tokenised corpus as a single stream of ids, in compact, self-contained binary files for training.

Ids are replaced by their corpus-wide frequency rank, so that the most frequent take one byte, and encoded
with Stream VByte. The output directory contains ``manifest.json``, which is written last and holds ``ids_by_rank``,
and ``tokens-<start>.svb`` files of whole documents. Numbers are little-endian, and the file layout is:

    magic "SVBTOK01"; start offset, document count, token count (int64); CRC-32 of the body (uint32)
    per document: doc_id (int64), null id flag (uint8), token count (uint32)
    control bytes, one per four tokens
    data bytes

Tasks write the files through PyArrow, so the directory must be on a file system that PyArrow supports.
"""

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64
from tokenizers import Tokenizer

from fraudsieve.llm import stream_vbyte
from fraudsieve.llm.batches import (
    BATCH_BYTES,
    split_batches_by_bytes,
    map_partitions,
    lengths_to_offsets,
    pack,
    spans,
    unpack_binary_array,
)
from fraudsieve.llm.chunks import ChunkEncoder
from fraudsieve.llm.frames import stored
from fraudsieve.llm.words import text_bytes
from fraudsieve.sources import files
from fraudsieve.sources.tables import create_local_table

TOKENS_PER_FILE = 2**23

_MAGIC = b"SVBTOK01"
_HEADER = struct.Struct("<8sqqqI")
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])


@dataclass(frozen=True)
class TokenFile:
    """A contiguous run of documents in the stream: its start offset, document ids and lengths, and token ranks."""

    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize to the token file format."""
        entries = np.empty(len(self.lengths), _INDEX_ENTRY_DTYPE)
        entries["doc_id"], entries["no_id"] = (
            self.doc_ids.fill_null(0),
            self.doc_ids.is_null(),
        )
        entries["n_tokens"] = self.lengths
        body = b"".join([entries.tobytes(), *stream_vbyte.encode(self.ranks)])
        return (
            _HEADER.pack(
                _MAGIC, self.start, len(entries), len(self.ranks), zlib.crc32(body)
            )
            + body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenFile":
        """Deserialize a token file. Raise ``ValueError`` if the magic number or checksum does not match."""
        magic, start, n_docs, n_tokens, checksum = _HEADER.unpack_from(content)
        body = memoryview(content)[_HEADER.size :]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("not a token file, or a damaged one")
        entries = np.frombuffer(body, _INDEX_ENTRY_DTYPE, n_docs)
        data_start = entries.nbytes + (n_tokens + 3) // 4
        ranks = stream_vbyte.decode(
            body[entries.nbytes : data_start], body[data_start:], n_tokens
        )
        doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["no_id"].copy())
        return cls(start, doc_ids, entries["n_tokens"].astype(np.int64), ranks)


def _uses_default_split_pattern(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> ChunkEncoder:
    """Return an encoder cached per worker, so that the tokenizer and its chunk cache are reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[bytes]) -> list[list[int]]:
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return ChunkEncoder(encode, _uses_default_split_pattern(json.loads(definition)))


def _tokenise_partition(
    batches: Iterator[pa.RecordBatch], definition: str, eos_id: int, id_dtype: np.dtype
):
    """Tokenise one partition of the sorted corpus, yielding each document's token ids and offset in the partition."""
    encode = _get_cached_encoder(definition)
    batch_offset = 0
    for batch in split_batches_by_bytes(batches, "text"):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "slice": np.full(len(batch), TaskContext.get().partitionId()),
                "place": batch_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack(ids, offsets),
            }
        )
        batch_offset += len(ids)


def _rank_ids_by_frequency(
    tokenised: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> list[int]:
    """Return the ids in use by descending frequency, then by id. The collect is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_bytes(batches, "ids"):
            counts += np.bincount(
                unpack_binary_array(batch["ids"])[0].view(id_dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        map_partitions(tokenised.select("ids"), count_tokens, "id long, uses long")
        .groupBy("id")
        .sum("uses")
    )
    return [
        token_id
        for token_id, _ in sorted(totals.collect(), key=lambda row: (-row[1], row[0]))
    ]


def _group_contiguous_documents(
    batches: Iterator[pa.RecordBatch], tokens_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Group documents that are contiguous in the stream and start in the same bucket of ``tokens_per_file`` tokens."""
    run, expected = [], None
    for batch in batches:
        starts = batch["start"].to_numpy()
        ends = starts + batch["n_tokens"].to_numpy()
        buckets = starts // tokens_per_file
        boundaries = (
            np.flatnonzero((starts[1:] != ends[:-1]) | (buckets[1:] != buckets[:-1]))
            + 1
        )
        for start_row, end_row in pairwise([0, *boundaries, len(batch)]):
            if run and (starts[start_row], buckets[start_row]) != expected:
                yield pa.concat_batches(run)
                run = []
            run.append(batch[start_row:end_row])
            expected = (ends[end_row - 1], buckets[start_row])
    if run:
        yield pa.concat_batches(run)


def _write_files(
    docs_with_offsets: DataFrame,
    output_uri: str,
    id_to_rank: np.ndarray,
    tokens_per_file: int,
) -> int:
    """Write the token files and return the file count. Each write is atomic, and task retries are idempotent."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(output_uri)
        fs.create_dir(root)
        for run in _group_contiguous_documents(batches, tokens_per_file):
            start = run["start"][0].as_py()
            ids = unpack_binary_array(run["ids"])[0].view(id_to_rank.dtype)
            temp_path = f"{root}/_unfinished-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(
                    TokenFile(
                        start,
                        run["doc_id"],
                        run["n_tokens"].to_numpy(),
                        id_to_rank[ids],
                    ).to_bytes()
                )
            fs.move(temp_path, f"{root}/tokens-{start:019d}.svb")
            yield pa.record_batch({"start": [start]})

    return map_partitions(docs_with_offsets, write_partition, "start long").count()


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise every text, append ``eos_id`` to each, and write the stream in ascending ``doc_id`` order.

    ``tokenizer_path`` points to a definition for the tokenizers library and only needs to exist on the driver.
    The tokenizer adds no special tokens, and special token strings in a text are encoded as ordinary text. Texts
    are shuffled once, into range partitions; only per-partition and per-id totals are collected to the driver.

    A null or empty text yields only the EOS token. Documents are never split, so a file may exceed
    ``tokens_per_file``. Every row is written, with null ids last and ties broken by text hash.
    Empty input produces a manifest and no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    vocab_size = (
        max(eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    tokenised = stored(
        map_partitions(
            texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            lambda batches: _tokenise_partition(
                batches, definition.value, eos_id, id_dtype
            ),
            "doc_id long, slice long, place long, n_tokens long, ids binary",
        )
    )
    partition_sizes = dict(sorted(tokenised.groupBy("slice").sum("n_tokens").collect()))
    partition_offsets = create_local_table(
        spark,
        list(zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))),
        "slice long, before long",
    )
    docs_with_offsets = tokenised.join(
        broadcast(partition_offsets), "slice"
    ).withColumn("start", col("before") + col("place"))

    ids_by_rank = _rank_ids_by_frequency(tokenised, id_dtype, vocab_size)
    id_to_rank = np.zeros(vocab_size, id_dtype)
    id_to_rank[ids_by_rank] = np.arange(len(ids_by_rank))

    def write_output(target_dir: str) -> None:
        n_files = _write_files(
            docs_with_offsets, files.uri(spark, target_dir), id_to_rank, tokens_per_file
        )
        manifest = {
            "files": n_files,
            "tokens": sum(partition_sizes.values()),
            "end_id": eos_id,
            "ids_by_rank": ids_by_rank,
        }
        files.write_text(spark, f"{target_dir}/manifest.json", json.dumps(manifest))

    files.publish_output(spark, output_dir, write_output)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids``, including the EOS token.

    ``ids`` holds little-endian unsigned 32-bit integers. A missing or corrupt file raises an error.
    """
    manifest = json.loads(files.read_text(spark, f"{input_dir}/manifest.json"))
    ids_by_rank = np.array(manifest["ids_by_rank"], "<u4")
    contents = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.svb")
        .load(input_dir)
        .select("content")
    )
    if (n_files := contents.count()) != manifest["files"]:
        raise ValueError(
            f"{input_dir} should hold {manifest['files']} token files but holds {n_files}"
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            TokenFile.from_bytes(content.as_buffer())
            for batch in batches
            for content in batch["content"]
        ):
            offsets = lengths_to_offsets(file.lengths)
            for start_row, end_row in spans(
                offsets, BATCH_BYTES // ids_by_rank.itemsize
            ):
                ids = ids_by_rank[file.ranks[offsets[start_row] : offsets[end_row]]]
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[start_row:end_row],
                        "start": file.start + offsets[start_row:end_row],
                        "n_tokens": file.lengths[start_row:end_row],
                        "ids": pack(
                            ids, offsets[start_row : end_row + 1] - offsets[start_row]
                        ),
                    }
                )

    return map_partitions(
        contents, decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )

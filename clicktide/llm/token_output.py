"""Write a corpus as token files for model training, and read them back.

The output directory contains :mod:`~clicktide.llm.token_format` files and a Parquet ``manifest`` that lists them in
order. Each task attempt writes to unique file names, and Spark commits the manifest last. A lost executor may
therefore leave an orphaned file, but the manifest never references it.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide import storage
from clicktide.llm.arrays import counts_to_offsets, run_start_mask, slice_batches
from clicktide.llm.documents import WRITE_SETTINGS, doc_id, doc_key, valid_utf8_text
from clicktide.llm.token_format import (
    DOCUMENT_DTYPE,
    TokenLayout,
    TokenReader,
    TokenWriter,
)
from clicktide.llm.tokenizing import BATCH_BYTES, Encoder
from clicktide.runtime import session_settings, get_shuffle_partitions

TOKENS_PER_FILE = 1 << 27

_WRITE_STATS_SCHEMA = (
    "task long, file_no long, file string, n_documents long, n_tokens long"
)
_TOKENS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_READ = 1 << 20


def _resolve_path(base_uri: str, file_name: str) -> tuple[FileSystem, str]:
    """Return a file's Arrow file system and path, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return FileSystem.from_uri(f"{re.sub('^s3a:', 's3:', base_uri)}/{file_name}")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        ids, counts = encoder.encode(batch["text"])
        documents = np.empty(len(batch), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = counts
        yield documents, ids


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    plane_bits: int = TokenLayout.plane_bits,
    tokens_per_chunk: int = TokenLayout.chunk_ids,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new ``output_dir`` in ``doc_id`` order.

    ``tokenizer_file`` is read on the driver; see :class:`Encoder` for ``by_word``. Each task writes a range of
    documents and rolls over to a new file once the current one reaches ``tokens_per_file`` tokens. ``output_dir``
    must be on a file system that both Spark and Arrow can access.

    A null or empty text is encoded as just ``end_id``. Null ids sort last, ties are broken by a hash of the text, and
    duplicate rows are all written. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    layout = TokenLayout(
        Encoder(tokenizer_json, end_id, by_word).id_bits, plane_bits, tokens_per_chunk
    )
    # The fixed-size vocabulary is safe to broadcast. Workers reuse their copy, including the word cache, across tasks.
    encoder_args = spark.sparkContext.broadcast((tokenizer_json, end_id, by_word, []))
    storage.make_dirs(spark, output_dir)
    base_uri = storage.as_uri(spark, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_batches = _encode_batches(batches, Encoder(*encoder_args.value))
        for file_idx, first_batch in enumerate(encoded_batches):
            file_name = f"tokens-{partition_id:06}-{file_idx:04}-{uuid.uuid4().hex}.bin"
            file_system, path = _resolve_path(base_uri, file_name)
            with file_system.open_output_stream(path, buffer_size=1 << 20) as sink:
                writer = TokenWriter(sink, layout)
                for documents, ids in chain([first_batch], encoded_batches):
                    writer.add(documents, ids)
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": partition_id,
                        "file_no": file_idx,
                        "file": file_name,
                        **counts,
                    }
                ]
            )

    partitioned = docs.select(
        doc_key(), doc_id(), valid_utf8_text()
    ).repartitionByRange(get_shuffle_partitions(spark), "doc_key")
    write_stats = partitioned.sortWithinPartitions("doc_key").mapInArrow(
        write_files, _WRITE_STATS_SCHEMA
    )
    # The unpartitioned window is small: it has only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("task", "file_no")) - F.col(
        "n_tokens"
    )
    with session_settings(spark, WRITE_SETTINGS):
        write_stats.select(
            "file", start.alias("start"), "n_tokens", "n_documents"
        ).write.parquet(f"{output_dir}/manifest")


def _read_document_batches(
    reader: TokenReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    offsets = counts_to_offsets(reader.documents["n_tokens"])
    batch_starts = np.flatnonzero(
        run_start_mask(offsets[:-1] // _TOKENS_PER_READ)
    ).tolist()
    for start, end in zip(batch_starts, [*batch_starts[1:], len(reader.documents)]):
        documents = reader.documents[start:end]
        doc_offsets = offsets[start : end + 1]
        ids = reader.ids(int(doc_offsets[0]), int(doc_offsets[-1]))
        buffers = [
            None,
            pa.py_buffer(
                ((doc_offsets - doc_offsets[0]) * ids.itemsize).astype(np.int32)
            ),
            pa.py_buffer(ids),
        ]
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": file_start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(documents), buffers),
        }
        yield pa.record_batch(columns)


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read :func:`write_tokens` output as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian uint32 values.
    """
    base_uri = storage.as_uri(spark, input_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = _resolve_path(base_uri, entry["file"])
            with file_system.open_input_file(path) as source:
                yield from _read_document_batches(TokenReader(source), entry["start"])

    manifest = spark.read.schema("file string, start long").parquet(
        f"{input_dir}/manifest"
    )
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_files, _TOKENS_SCHEMA
    )

"""Store a tokenized corpus in seekable Zstandard files, with one frame per document.

Texts are encoded and compressed in the tasks that read them, so only compressed frames are shuffled
and sorted. The output folder holds the token files and a Parquet `manifest` that lists them in
`doc_id` order. Each task attempt writes to unique file names, and Spark commits the manifest rows
of only one attempt, so orphan files left by a lost executor are never read.
"""

import re
import uuid
from array import array
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    slice_by_text_bytes,
    rebatch_by_key,
)
from sheetmart.llm.documents import select_texts
from sheetmart.llm.seekable import (
    SeekableReader,
    SeekableWriter,
    create_frame_compressor,
)
from sheetmart.llm.tokenizing import TextEncoder
from sheetmart.operators.joins import skew_aware_join
from sheetmart.operators.sequences import with_window_columns
from sheetmart.session import broadcast_with_code
from sheetmart.sources.files import SharedPath

FILE_BYTES = 256 * 2**20
_ENCODE_BATCH_BYTES = 2**22
_IDS_PER_BATCH = 2**20
# Sample size for range boundaries. Affects how documents split into files, not the overall content.
_SAMPLES_PER_RANGE = 100
_FRAME_SCHEMA = "range int, doc_id long, n_tokens long, frame binary"
_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, documents long, tokens long, id_type string"


def write_token_files(
    docs_df: DataFrame, folder: str, encoder: TextEncoder, file_bytes: int = FILE_BYTES
) -> None:
    """Tokenize all documents and write them to a new folder in ascending `doc_id` order.

    A null or empty text produces only the end token, and duplicate rows are not removed. The folder
    must be on a file system that PyArrow can access from every executor.
    """
    spark = docs_df.sparkSession
    texts_df = select_texts(docs_df)
    num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Broadcast the encoder so that its word cache persists for the lifetime of each worker.
    encode = partial(_encode_frames, encoder=broadcast_with_code(spark, encoder))
    frames_df = texts_df.mapInArrow(
        partial(encode, cuts=_compute_range_boundaries(texts_df, num_ranges)),
        _FRAME_SCHEMA,
    )
    sorted_df = frames_df.repartitionById(num_ranges, "range").sortWithinPartitions(
        "doc_id", "frame"
    )
    uri = _to_arrow_uri(spark, folder)
    write = partial(
        _write_files, folder=uri, id_type=encoder.id_type.str, file_bytes=file_bytes
    )
    sorted_df.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token file, with its token offset in the corpus as `start`."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    cumulative_df = with_window_columns(manifest_df, [], ["file"], sums=["tokens"])
    return cumulative_df.select(
        *manifest_df.columns, (F.col("tokens_so_far") - F.col("tokens")).alias("start")
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens` and `token_ids`.

    If `doc_ids_df` is given, only the frames for its `doc_id` values are fetched and decompressed,
    and unknown ids are ignored. `token_ids` is an array, or a binary column of little-endian 32-bit
    integers if `packed` is set.
    """
    files_df = read_manifest(spark, folder)
    if doc_ids_df is not None:
        files_df = _match_ids_to_files(files_df, doc_ids_df)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read = partial(_read_files, folder=_to_arrow_uri(spark, folder), packed=packed)
    ids_type = "binary" if packed else "array<int>"
    partitioned_df = files_df.repartitionByRange(
        num_partitions, "file"
    ).sortWithinPartitions("file")
    return partitioned_df.mapInArrow(
        read, f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3[an]:", "s3:", SharedPath(spark, folder).uri())


def _match_ids_to_files(manifest_df: DataFrame, doc_ids_df: DataFrame) -> DataFrame:
    """Join each requested id to the manifest rows of the files that may contain it.

    The candidates are the last file that starts before the id and any file that starts with it.
    """
    ids_df = doc_ids_df.select(F.col("doc_id").cast("long")).dropna().distinct()
    file_starts_df = manifest_df.select(F.col("first_doc_id").alias("doc_id"), "file")
    # An empty `place` sorts a requested id before the files that start with that id.
    combined_df = file_starts_df.unionByName(ids_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn("place", F.coalesce("file", F.lit("")))
    windowed_df = with_window_columns(
        combined_df, [], ["doc_id", "place"], neighbours=["file"]
    )
    preceding_df = windowed_df.filter("file IS NULL").select(
        "doc_id", F.col("previous_file").alias("file")
    )
    candidates_df = preceding_df.union(ids_df.join(file_starts_df, "doc_id"))
    requests_df = skew_aware_join(
        candidates_df, manifest_df, "file", "inner", left_id="doc_id"
    )
    return requests_df.filter("doc_id <= last_doc_id")


def _compute_range_boundaries(texts_df: DataFrame, num_ranges: int) -> np.ndarray:
    """Return `doc_id` boundaries that split the documents into ranges of roughly equal size.

    Spark's built-in range partitioning would encode every text a second time just to sample ids.
    """
    ids_df = texts_df.select("doc_id")
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(ids_df.count(), 1))
    sample = np.sort(ids_df.sample(fraction, seed=0).toArrow()["doc_id"].to_numpy())
    return np.array(
        [chunk[0] for chunk in np.array_split(sample, num_ranges)[1:] if len(chunk)],
        np.int64,
    )


def _encode_frames(batches: Batches, encoder: Broadcast, cuts: np.ndarray) -> Batches:
    compressor = create_frame_compressor()
    bytes_per_id = encoder.value.id_type.itemsize
    for batch in slice_by_text_bytes(batches, _ENCODE_BATCH_BYTES):
        encoded = encoder.value.encode(batch["text"])
        yield pa.record_batch(
            {
                "range": np.searchsorted(cuts, batch["doc_id"], side="right").astype(
                    np.int32
                ),
                "doc_id": batch["doc_id"],
                "n_tokens": [len(ids) // bytes_per_id for ids in encoded],
                "frame": list(map(compressor.compress, encoded)),
            }
        )


def _write_files(
    batches: Batches, folder: str, id_type: str, file_bytes: int
) -> Batches:
    fs, root = FileSystem.from_uri(folder)
    documents = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist(), batch["frame"])
        for batch in batches
    )
    for file_no, first_doc in enumerate(documents):
        file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_no:08}-{uuid.uuid4().hex}.zst"
        index = array("q")
        with fs.open_output_stream(
            f"{root}/{file_name}", None, buffer_size=2**20
        ) as stream:
            writer = SeekableWriter(stream)
            for doc_id, n_tokens, frame in chain([first_doc], documents):
                writer.add(frame.as_py())
                index.extend([doc_id, n_tokens])
                if writer.size >= file_bytes:
                    break
            writer.finish(np.array(index, "<i8").tobytes())
        row = {"file": file_name, "first_doc_id": index[0], "last_doc_id": index[-2]}
        row |= {
            "documents": len(index) // 2,
            "tokens": sum(index[1::2]),
            "id_type": id_type,
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_files(batches: Batches, folder: str, packed: bool) -> Batches:
    fs, root = FileSystem.from_uri(folder)
    for batch in rebatch_by_key(batches, "file"):
        aggregations = [("doc_id", "list")] if "doc_id" in batch.column_names else []
        by_file = pa.table(batch).group_by(
            ["file", "start", "id_type"], use_threads=False
        )
        for file_info in by_file.aggregate(aggregations).to_pylist():
            with fs.open_input_file(f"{root}/{file_info['file']}") as stream:
                yield from _read_file(SeekableReader(stream), file_info, packed)


def _read_file(reader: SeekableReader, file_info: dict, packed: bool) -> Batches:
    doc_ids, counts = np.frombuffer(reader.index(), "<i8").reshape(-1, 2).T
    starts = file_info["start"] + lengths_to_offsets(counts)
    selected = np.flatnonzero(np.isin(doc_ids, file_info.get("doc_id_list", doc_ids)))
    batch_splits = (
        np.flatnonzero(np.diff(np.cumsum(counts[selected]) // _IDS_PER_BATCH)) + 1
    )
    for frames in np.split(selected, batch_splits):
        ids = np.frombuffer(
            b"".join(reader.contents(frames)), file_info["id_type"]
        ).astype("<i4")
        offsets = lengths_to_offsets(counts[frames])
        if packed:
            token_ids = pa.array(
                [ids[a:b].tobytes() for a, b in pairwise(offsets)], pa.binary()
            )
        else:
            token_ids = to_list_array(ids, offsets)
        columns = {
            "doc_id": doc_ids[frames],
            "start": starts[frames],
            "n_tokens": counts[frames],
        }
        yield pa.record_batch(columns | {"token_ids": token_ids})

"""Restore deliveries that were archived line by line to CSV files that can be reloaded."""

from __future__ import annotations

import hashlib
import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.files import HadoopFolder
from tillhouse.sources.landing import (
    CRLF,
    FEED_HEADER,
    FILE_CHUNKS_SCHEMA,
    LandingFolder,
)

# Maximum records per file chunk, which bounds how much of a file a task holds in memory.
PIECE_RECORDS = 20_000


def restore_files(lines: DataFrame, folder: str) -> LandingFolder:
    """Rebuild the source files in ``folder`` from ``source_file, line_no, line`` rows.

    Executors write the files through Arrow, because Spark's writer cannot set file names and one subfolder per file
    would slow down later listings. Each chunk is written atomically, and task retries are idempotent. Source file
    names may be too long or hidden, so chunks are named by hash and tracked in a lookup table.
    """
    target = HadoopFolder(lines.sparkSession, folder)
    target.make()
    uri = re.sub("^s3a:", "s3:", quote(target.path, safe="/:@"))

    # Nested so that it is serialized by value and executors do not need this package installed.
    def write_chunk(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        source_file, records_before = (part.as_py() for part in key)
        chunk = chunk.sort_by("line_no")
        header = [] if chunk["line_no"][0].as_py() == 1 else [FEED_HEADER]
        file_name = (
            f"{hashlib.sha256(source_file.encode()).hexdigest()}-{records_before}.csv"
        )
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(CRLF.join([*header, *chunk["line"].to_pylist(), ""]).encode())
        fs.move(temp_path, f"{path}/{file_name}")
        return pa.table(
            {
                "_name": [file_name],
                "source_file": [source_file],
                "records_before": [records_before],
            }
        )

    record_index = F.greatest(F.col("line_no") - 2, F.lit(0))
    chunked_df = lines.filter(F.col("line_no") >= 1).withColumn(
        "records_before", record_index - record_index % PIECE_RECORDS
    )
    chunk_lookup_df = chunked_df.groupBy("source_file", "records_before").applyInArrow(
        write_chunk, FILE_CHUNKS_SCHEMA
    )
    restored_folder = LandingFolder(
        target.path, line_end=CRLF, pieces=f"{target.path}/_archive/pieces"
    )
    chunk_lookup_df.write.mode("append").parquet(restored_folder.pieces)
    return restored_folder

"""Jobs over delivered report files: quarantine, resequencing, registry merges, serials."""

import os

import pytest
from pyspark.sql import functions as F
from regulus.operators.files import join_pieces, write_pieces
from regulus.session import session_conf


def test_documents_are_written_and_joined_from_pieces(spark, tmp_path):
    # Made-up documents; with two rows to a batch, they start and end within batches and span several.
    sizes = {"a.xml": 5, "b.xml": 1, "ü.xml": 4}
    rows = [(f"{tmp_path}/{name}", k, f"<ü{k}/>\n") for name, size in sizes.items() for k in range(1, size + 1)]
    pieces = spark.createDataFrame(rows, "path string, records long, content string").coalesce(1).sortWithinPartitions("path", "records")
    with session_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        written = {r.path: (r.records, r.bytes) for r in write_pieces(pieces).collect()}
        joined = {r.path: r.content for r in join_pieces(pieces).collect()}
        again = write_pieces(pieces).count()
        with pytest.raises(Exception, match="exists with other content"):
            write_pieces(pieces.where("records != 2")).collect()
    assert again == len(sizes) and sorted(os.listdir(tmp_path)) == sorted(sizes)
    for name, size in sizes.items():
        text = "".join(f"<ü{k}/>\n" for k in range(1, size + 1))
        path = f"{tmp_path}/{name}"
        assert joined[path] == text and open(path, encoding="utf-8").read() == text
        assert written[path] == (size, len(text.encode()))

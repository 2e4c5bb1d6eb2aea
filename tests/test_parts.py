"""Part assignment under a byte cap: laws, the fixed example, and the greedy writer by brute force."""

import random
import zipfile

import pytest

from regulus.operators import files


def records(spark, sizes, envelope, groups=("a",)):
    rows = [(g, i, s, envelope) for g in groups for i, s in enumerate(sizes)]
    return spark.createDataFrame(rows, "grp string, k long, bytes long, envelope long")


def parts_of(df):
    return [r.part for r in df.orderBy("grp", "record_no").collect()]


def _greedy(sizes, envelope, cap):
    parts, used, part = [], 0, 1
    for i, s in enumerate(sizes):
        if i > 0 and envelope + used + s > cap:
            part, used = part + 1, 0
        used += s
        parts.append(part)
    return parts


@pytest.mark.parametrize("far", [(1 << 31) - 1, 10])
def test_archives_of_compressed_files_are_plain_zip_files(tmp_path, monkeypatch, far):
    monkeypatch.setattr(files, "FAR", far)
    texts = {"a.xml": b"<a/>" * 900_000, "b.xml": b"", "é.xml": bytes(range(256)) * 9}
    members = []
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text)
        members.append((name, f"{tmp_path}/{name}.packed", *files.deflate(f"{tmp_path}/{name}", f"{tmp_path}/{name}.packed")))
    assert files.write_zip(f"{tmp_path}/all.zip", members) == (tmp_path / "all.zip").stat().st_size
    with zipfile.ZipFile(tmp_path / "all.zip") as archive:
        assert archive.testzip() is None
        assert {name: archive.read(name) for name in archive.namelist()} == texts

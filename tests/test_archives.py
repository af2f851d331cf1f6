"""Tests for ZIP extraction, using synthetic and deliberately corrupted archives."""

import hashlib
import random
import zipfile

import pytest

from tendershare.errors import MissingInputError
from tendershare.plans.registry import extract_registry_batch
from tendershare.queries import basics
from tendershare.sources.archives import partition_archives_by_size
from tendershare.sources.landing import LandedFile, decode_file_name
from tests.compare import assert_same_rows
from tests.samples import make_zip

TEXT = "JOÃO;1\n".encode("latin-1") * 500


def flip_byte(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


CORRUPT_ARCHIVES = {
    "truncated.zip": make_zip(("a", TEXT))[:-10],
    "headless.zip": make_zip(("a", TEXT))[20:],
    "page.zip": b"<html>Not found</html>",
    "empty.zip": b"",
    "checksum.zip": make_zip(
        ("good", TEXT), ("bad", b"12345"), method=zipfile.ZIP_STORED
    ).replace(b"12345", b"12346"),
    "deflate.zip": flip_byte(make_zip(("a", TEXT)), 33),
    "bzip2.zip": flip_byte(make_zip(("a", TEXT), method=zipfile.ZIP_BZIP2), 36),
}


@pytest.fixture
def expand(warehouse, tmp_path):
    def extract(archives):
        (tmp_path / "downloads").mkdir(exist_ok=True)
        for name, content in archives.items():
            (tmp_path / "downloads" / name).write_bytes(content)
        results_df = extract_registry_batch(
            warehouse, str(tmp_path / "downloads"), str(tmp_path / "landing")
        )
        extracted_paths = [
            path for path in (tmp_path / "landing").rglob("*") if path.is_file()
        ]
        return results_df.drop("error"), sorted(
            (decode_file_name(str(path)), path.read_bytes()) for path in extracted_paths
        )

    return extract


def expanded(archive, member, content):
    return (
        archive,
        member,
        "expanded",
        len(content),
        hashlib.sha256(content).hexdigest(),
    )


def test_corrupt_archives_are_skipped_without_failing_batch(expand):
    results_df, extracted_files = expand(
        {
            "fine.zip": make_zip(("a", TEXT), ("b", b"")),
            "no members.zip": make_zip(),
            **CORRUPT_ARCHIVES,
        }
    )
    failures = [(name, None, "failed", None, None) for name in CORRUPT_ARCHIVES]
    assert_same_rows(
        results_df,
        [expanded("fine.zip", "a", TEXT), expanded("fine.zip", "b", b""), *failures],
    )
    assert extracted_files == [("a", TEXT), ("b", b"")]


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_handles_directories_duplicate_names_and_path_traversal(expand, tmp_path):
    first_archive = make_zip(
        ("folder/", b""),
        ("folder/a", b"old"),
        ("folder/a", b"new"),
        ("../../escape", b"x"),
    )
    results_df, extracted_files = expand(
        {"1.zip": first_archive, "2.zip": make_zip(("folder/a", b"other"))}
    )
    assert results_df.count() == 3
    assert extracted_files == [
        ("../../escape", b"x"),
        ("folder/a", b"new"),
        ("folder/a", b"other"),
    ]
    assert not (tmp_path / "escape").exists()


def test_large_archives_are_streamed(expand):
    random_bytes = random.Random(0).randbytes(3 << 20)
    archive = make_zip(("noise", random_bytes))
    results_df, extracted_files = expand(
        {"large.zip": archive, "cut.zip": archive[:-9], "headless.zip": archive[9:]}
    )
    assert results_df.filter("status = 'failed'").count() == 2 and extracted_files == [
        ("noise", random_bytes)
    ]


def test_extraction_is_idempotent_and_keeps_downloads(expand, tmp_path):
    archives = {"fine.zip": make_zip(("a", TEXT))}
    assert expand(archives)[1] == expand({})[1] == [("a", TEXT)]
    assert (tmp_path / "downloads" / "fine.zip").exists()


def test_zipped_csv_matches_uncompressed_csv(spark, awkward_dir):
    assert_same_rows(
        basics.read_zipped_csv(spark, awkward_dir),
        basics.read_positional_csv(spark, awkward_dir),
    )


@pytest.mark.parametrize(
    "archives", [CORRUPT_ARCHIVES, {}], ids=["all damaged", "none"]
)
def test_raises_without_valid_archives(expand, archives):
    with pytest.raises(MissingInputError, match="could be expanded"):
        expand(archives)


def test_partitioning_isolates_large_archives_and_groups_small_ones(spark):
    sizes = [1000] * 500 + [(50 + i) << 20 for i in range(22)]
    partitioned_df = partition_archives_by_size(
        spark, [LandedFile(f"file:/{n}", str(n), size) for n, size in enumerate(sizes)]
    )
    partition_counts_df = (
        partitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert_same_rows(partition_counts_df.select("count"), zip([1] * 22 + [500]))

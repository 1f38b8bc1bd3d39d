import gzip
import random

import pytest

from tallybrook.jobs.word_reports import LineMetrics, write_frequent_words
from tallybrook.session import overridden
from tallybrook.sources.text_files import read_lines, read_numbered_lines, stream_lines
from tests.comparing import assert_rows


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_shard_lines(folder):
    return sorted(
        "".join(shard.read_text() for shard in folder.glob("part-*")).splitlines()
    )


@pytest.mark.parametrize("small_bytes", [0, 10, 1000])
def test_handles_line_endings_byte_order_marks_and_special_characters_in_paths(
    spark, tmp_path, small_bytes
):
    files = {
        "mixed.txt": "a\r\nb\rc\n\nd\f\x85\u2028e",
        "sub folder/k=v/100% é+x.txt": "\ufeff\ufeffmark\n",
        "empty.txt": "",
        "only mark.txt": "\ufeff",
        "mark and end.txt": "\ufeff\r",
    }
    folder = write_files(tmp_path / "in box", files)
    # Synthetic invalid UTF-8 bytes.
    (tmp_path / "in box" / "broken.txt").write_bytes(b"a\xe2\x82\n\xff")
    assert_rows(
        read_numbered_lines(spark, folder, relative_to=folder, small_bytes=small_bytes),
        [
            *(
                ("mixed.txt", *line)
                for line in enumerate(["a", "b", "c", "", "d\f\x85\u2028e"], 1)
            ),
            ("sub folder/k=v/100% é+x.txt", 1, "\ufeffmark"),
            ("mark and end.txt", 1, ""),
            ("broken.txt", 1, "a\ufffd"),
            ("broken.txt", 2, "\ufffd"),
        ],
    )


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    rng = random.Random(6)
    lines = [f"\ufeff{index}" * rng.choice([1, 1, 2, 60]) for index in range(150)]
    text = "first\n" + "".join(
        line + rng.choice(["\n", "\r", "\r\n"]) for line in lines
    )
    folder = write_files(tmp_path, {"big.txt": text, "skipped.log": "no"})
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"x\ny"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "251"}):
        assert_rows(
            read_numbered_lines(
                spark, f"{folder}/*.txt*", relative_to=folder, small_bytes=100
            ),
            [("big.txt", *line) for line in enumerate(["first", *lines], 1)]
            + [("packed.txt.gz", 1, "x"), ("packed.txt.gz", 2, "y")],
        )


@pytest.mark.parametrize(
    "name", ["_notes.txt", "deep/er/.notes.txt", "_drafts/notes.txt"]
)
def test_hidden_paths_skipped_by_spark_are_rejected(spark, tmp_path, name):
    job_artifacts = {"_SUCCESS": "", ".old.txt.crc": "", "_temporary/_half.txt": "no"}
    folder = write_files(tmp_path, {"a.txt": "seen"} | job_artifacts)
    assert_rows(read_lines(spark, folder), [("seen",)])
    write_files(tmp_path, {name: "unseen"})
    for path in (folder, f"{folder}/*", f"{folder}/{name.removesuffix('/notes.txt')}"):
        with pytest.raises(ValueError, match="cannot read"):
            read_lines(spark, path)
    assert_rows(read_lines(spark, f"{folder}/a*"), [("seen",)])


@pytest.mark.parametrize("branch", ["last", "a b%20+", "[x]", "{a,b}"])
def test_hidden_file_is_detected_among_many_subfolders(spark, tmp_path, branch):
    files = {f"{index}/a.txt": "seen" for index in range(10)} | {
        f"{branch}/in/_b.txt": "unseen"
    }
    with pytest.raises(ValueError, match="in/_b.txt"):
        read_lines(spark, write_files(tmp_path, files))


def test_stream_lines_warns_about_skipped_hidden_files(spark, tmp_path, caplog):
    stream_lines(spark, write_files(tmp_path, {"a.txt": "seen", "_SUCCESS": ""}))
    assert "not read" not in caplog.text
    stream_lines(spark, write_files(tmp_path, {"deep/_notes.txt": "unseen"}))
    assert "deep/_notes.txt are not read" in caplog.text


def test_frequent_words_are_written_to_shards(spark, tmp_path):
    files = {"a.txt": "a B\n" * 100, "b/c.txt": "\n \t\r\nb\U0001f600!"}
    folder = write_files(tmp_path / "in", files)
    metrics = write_frequent_words(spark, folder, str(tmp_path / "out"))
    assert read_shard_lines(tmp_path / "out") == ["b: 101"]
    assert metrics == LineMetrics(103, 2, 306, 0, 4, 306 / 103)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("12\n\n", LineMetrics(2, 1, 2, 0, 2, 1.0)),
        ("", LineMetrics(0, 0, 0, None, None, None)),
    ],
)
def test_metrics_are_reported_even_without_words(spark, tmp_path, text, expected):
    folder = write_files(tmp_path / "in", {"a.txt": text})
    assert write_frequent_words(spark, folder, str(tmp_path / "out")) == expected
    assert read_shard_lines(tmp_path / "out") == []


def test_output_path_is_required_and_must_not_exist(spark, tmp_path):
    folder = write_files(tmp_path, {"a.txt": "precious"})
    with pytest.raises(ValueError, match="output path"):
        write_frequent_words(spark, folder, "")
    with pytest.raises(Exception, match="already exists"):
        write_frequent_words(spark, folder, folder)
    assert (tmp_path / "a.txt").read_text() == "precious"

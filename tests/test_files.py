"""Tests for reading raw lines from files with arbitrary names and byte content."""

import re

from labstrata.sources.files import assign_line_numbers, read_raw_lines
from labstrata.sources.scratch import materialize
from tests.builders import bag, get_physical_plan

UTF8_BOM = "\ufeff".encode()


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return {f"file:{directory}/{name}": len(content) for name, content in files.items()}


def test_regular_files_use_native_text_source(spark, tmp_path):
    plan = get_physical_plan(
        read_raw_lines(spark, write_files(tmp_path, {"a.csv": UTF8_BOM + b"x\n"}))
    )
    assert "Scan text" in plan and not re.search("Python|Arrow", plan)


def test_line_numbers_and_bytes_are_preserved_across_input_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "128")
    # Synthetic input: a BOM on every data line, invalid UTF-8, and no trailing newline.
    content = b"".join(UTF8_BOM + b"%d|\xff\r\n\n" % i for i in range(30)) + b"end"
    file_names = [
        "a.csv",
        "é +%20#.csv",
        "_a",
        ".a",
        "a*[1]",
        "a:b",
        "a.gz",
        "a._COPYING_",
        "_b/k=v/a",
        "c:d/a",
    ]
    files = dict.fromkeys(file_names, content) | {
        "mark": UTF8_BOM,
        "marked": UTF8_BOM + b"\n",
        "blank": b"\n",
    }
    file_sizes = write_files(tmp_path, files | {"empty": b""})
    assert bag(
        assign_line_numbers(materialize(read_raw_lines(spark, file_sizes)), file_sizes)
    ) == {
        (f"file:{tmp_path}/{name}", line_no, line): 1
        for name, content in files.items()
        for line_no, line in enumerate(content.removesuffix(b"\n").split(b"\n"), 1)
    }

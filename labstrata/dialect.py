"""The file naming convention and CSV dialect of source files.

The regexes are valid in both Python and Java, so the Python code that parses file names and
headers stays consistent with the column expressions that parse lines at scale.
"""

import re
from collections.abc import Iterable

SEPARATOR = "|"
EXTENSION = ".csv"
BYTE_ORDER_MARK = "\ufeff"

# Matches a top-level SENDER_Table.csv or SENDER_Table_anything.csv; group 1 is the table name.
FILE_NAME_PATTERN = r"[^/_]*_([^/_]+)(?:_[^/]*)?\.csv"

# Matches a field and its trailing separator. Inside double quotes, | is literal and \" is a quote.
# Possessive quantifiers prevent a regex stack overflow on very long fields.
FIELD_PATTERN = r'((?:"(?:[^"\\]++|\\"?+)*+")?+[^|]*+)\|'


def is_csv(file_name: str) -> bool:
    """Return whether the file is a top-level CSV file; the extension is case-sensitive."""
    return file_name.endswith(EXTENSION) and "/" not in file_name


def parse_table_name(file_name: str) -> str | None:
    """Return the target table name for a file, or None if the file name doesn't match the pattern."""
    match = re.fullmatch(FILE_NAME_PATTERN, file_name)
    return match[1].lower() if match else None


def consume_header(lines: Iterable[str]) -> tuple[str, ...]:
    """Consume lines through the first non-blank one and return its column names, or () if all are blank."""
    for line in lines:
        header = line.removeprefix(BYTE_ORDER_MARK).rstrip("\r\n")
        if header.strip(" "):
            return parse_column_names(header)
    return ()


def parse_column_names(header: str) -> tuple[str, ...]:
    """Parse a header into lowercase column names. Empty and duplicate names get a positional suffix."""
    names: list[str] = []
    for field in re.findall(FIELD_PATTERN, header + SEPARATOR):
        if len(field) > 1 and field[0] == field[-1] == '"':
            field = field[1:-1].replace('\\"', '"')
        name = field.lower()
        while not name or name in names:
            name += f"_c{len(names)}"
        names.append(name)
    return tuple(names)

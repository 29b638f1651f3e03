"""A small reader of CSV text, character by character, to check the one that
runs in Spark."""

from __future__ import annotations

import re

_FIELD_END = re.compile(r",|\r?\n|\Z")


def _field_end(text: str, start: int) -> int:
    """Where an unquoted field ends: a CR ends it only before an LF."""
    return _FIELD_END.search(text, start).start()


def tokenize(text: str) -> list[tuple[list[str | None], str | None]]:
    """Split CSV text into (fields, error) per record; ``error`` is None for
    a well-formed record."""
    records: list[tuple[list[str | None], str | None]] = []
    n = len(text)
    i = 0
    while i < n:
        # Fast path: a line without quotes.
        end = text.find("\n", i)
        line_end = n if end < 0 else end
        line = text[i:line_end]
        if '"' not in line:
            if end >= 0 and line.endswith("\r"):
                line = line[:-1]
            if line:
                records.append(([f if f != "" else None for f in line.split(",")], None))
            i = line_end + 1
            continue
        fields: list[str | None] = []
        error = None
        while True:
            if i < n and text[i] == '"':
                j = i + 1
                buf = []
                closed = False
                while j < n:
                    q = text.find('"', j)
                    if q < 0:
                        buf.append(text[j:])
                        j = n
                        break
                    buf.append(text[j:q])
                    if q + 1 < n and text[q + 1] == '"':
                        buf.append('"')
                        j = q + 2
                        continue
                    j = q + 1
                    closed = True
                    break
                if not closed:
                    fields.append("".join(buf))
                    error = "unterminated_quote"
                    i = n
                    break
                fields.append("".join(buf))
                i = j
                if i < n and text[i] not in ",\n" and text[i:i + 2] != "\r\n":
                    error = error or "text_after_quote"
                    i = _field_end(text, i)
            else:
                j = _field_end(text, i)
                value = text[i:j]
                fields.append(value if value != "" else None)
                i = j
            if i >= n:
                break
            if text[i] == ",":
                i += 1
                if i >= n:
                    fields.append(None)
                    break
                continue
            if text[i] == "\r" and i + 1 < n and text[i + 1] == "\n":
                i += 2
                break
            if text[i] == "\n":
                i += 1
                break
        records.append((fields, error))
    return records

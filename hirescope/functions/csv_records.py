"""RFC 4180 record splitting of one exported CSV file held in a table cell.

The export files live in a column, not in files Spark could scan, and a cut-off file must still be
read record by record so that only its broken tail is rejected. This helper splits one file into
records with their status; typing and NA handling are Spark expressions applied afterwards.
"""

from __future__ import annotations


def split_records(text: str | None, expected_fields: int = 10):
    """The data records of a CSV text, after its header, as (row_no, fields, reason) tuples.

    reason is None for a good record, else 'unclosed_quote', 'no_line_end' or 'field_count'.
    A UTF-8 byte-order mark is ignored; line ends are LF or CRLF; a quoted cell keeps commas,
    doubled quotes (as one quote) and line breaks verbatim.
    """
    if text is None:
        return None
    if text.startswith("\ufeff"):
        text = text[1:]
    records = []
    fields: list[str] = []
    cell: list[str] = []
    in_quotes = False
    started = False
    i, n = 0, len(text)
    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cell.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                cell.append(ch)
            i += 1
            continue
        if ch == '"' and not cell:
            in_quotes = True
            started = True
        elif ch == ",":
            fields.append("".join(cell))
            cell = []
            started = True
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            fields.append("".join(cell))
            records.append((fields, None))
            fields, cell, started = [], [], False
            i += 2 if ch == "\r" else 1
            continue
        else:
            cell.append(ch)
            started = True
        i += 1
    if in_quotes:
        fields.append("".join(cell))
        records.append((fields, "unclosed_quote"))
    elif started or cell or fields:
        fields.append("".join(cell))
        records.append((fields, "no_line_end"))
    out = []
    header = None
    for fields, reason in records:
        if header is None:
            header = fields
            continue
        if reason is None and len(fields) != expected_fields:
            reason = "field_count"
        out.append((len(out) + 1, fields, reason))
    return {"header": header, "records": out}

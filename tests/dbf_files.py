"""A small dBase III writer for building test files."""

from __future__ import annotations

import datetime as dt
import struct


def write_dbf(path: str, fields, rows, encoding: str = "iso-8859-1") -> None:
    """fields: (name, type, length, decimals); rows: (deleted, values)."""
    rlen = 1 + sum(f[2] for f in fields)
    hlen = 32 + 32 * len(fields) + 1
    out = bytearray()
    out += struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(rows), hlen, rlen)
    for name, ftype, flen, fdec in fields:
        out += struct.pack("<11sc4xBB14x", name.upper().encode("ascii"), ftype.encode("ascii"), flen, fdec)
    out += b"\r"
    for deleted, values in rows:
        rec = bytearray(b"*" if deleted else b" ")
        for (name, ftype, flen, fdec), v in zip(fields, values):
            if v is None:
                cell = b" " * flen
            elif ftype == "C":
                cell = v.encode(encoding)[:flen].ljust(flen, b" ")
            elif ftype == "D":
                cell = v.strftime("%Y%m%d").encode("ascii")
            elif ftype == "L":
                cell = b"T" if v else b"F"
            elif ftype == "N":
                cell = (f"{v:.{fdec}f}" if fdec else str(int(v))).encode("ascii").rjust(flen, b" ")
            else:
                cell = repr(float(v)).encode("ascii").rjust(flen, b" ")
            rec += cell
        out += rec
    out += b"\x1a"
    with open(path, "wb") as f:
        f.write(out)


def sample_date(y, m, d):
    return dt.date(y, m, d)

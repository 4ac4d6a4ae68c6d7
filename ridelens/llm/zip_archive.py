"""Range reads from ZIP files whose members are stored, not compressed.

A member is located through the central directory at the file's end, and its
bytes are read in place, so nothing is extracted.  Large files use the ZIP64
records, which replace any field too small for its value.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

from pyarrow import NativeFile

END, END64_LOCATOR, END64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
END_BYTES, LONGEST_COMMENT, FULL_16, FULL_32 = 22, 0xFFFF, 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header_at: int


def _directory_place(file: NativeFile) -> tuple[int, int]:
    """Offset and length of the central directory."""
    size = file.size()
    tail_at = max(0, size - END_BYTES - LONGEST_COMMENT)
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(END)
    while at >= 0 and at + END_BYTES + struct.unpack_from("<H", tail, at + 20)[0] != len(tail):
        at = tail.rfind(END, 0, at)  # these bytes were part of the comment
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    entries, length, start = struct.unpack_from("<HII", tail, at + 10)
    if entries == FULL_16 or length == FULL_32 or start == FULL_32:
        locator = file.read_at(20, tail_at + at - 20)
        if locator[:4] == END64_LOCATOR:
            record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
            if record[:4] != END64:
                raise ValueError("damaged ZIP file: the ZIP64 end record is missing")
            length, start = struct.unpack_from("<QQ", record, 40)
    return start, length


def _wide_fields(extra: bytes, fields: list[int]) -> list[int]:
    """Replace the 32-bit fields that are full by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if f == FULL_32 else f for f in fields]
        at += 4 + length
    return fields


def members(file: NativeFile) -> dict[str, Member]:
    """All members by name; the last entry of a repeated name counts."""
    start, length = _directory_place(file)
    directory, at, found = file.read_at(length, start), 0, {}
    while directory[at:at + 4] == ENTRY:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_len, extra_len, comment_len = struct.unpack_from("<IIHHH", directory, at + 20)
        header_at, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        plain, packed, header_at = _wide_fields(extra, [plain, packed, header_at])
        found[name] = Member(name, method, packed, header_at)
        at += 46 + name_len + extra_len + comment_len
    return found


def stored_place(file: NativeFile, member: Member) -> int:
    """Offset of a stored member's first byte in the ZIP file."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    header = file.read_at(30, member.header_at)
    if header[:4] != LOCAL:
        raise ValueError(f"damaged ZIP file: {member.name} has no local header")
    return member.header_at + 30 + sum(struct.unpack_from("<HH", header, 26))

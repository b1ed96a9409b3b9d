"""Stored members of ZIP packages, found through the directory and read by range."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = (b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04")
#: Fixed parts of the records, after their four-byte signature.
_END_FORMAT, _END64_FORMAT, _ENTRY_FORMAT = "<4H2IH", "<Q2H2I4Q", "<6H3I5H2I"
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    """A member: its name, whether it is stored uncompressed, size, and header offset."""

    name: str
    stored: bool
    size: int
    header: int


def read_directory(file: BinaryIO) -> list[Member]:
    """Members of a package, from its central directory or the ZIP64 one."""
    length = file.seek(0, 2)
    tail_at = max(0, length - (22 + _FULL16 + 20))  # the longest comment, and a locator before the record
    file.seek(tail_at)
    tail = file.read(length - tail_at)
    end = tail.rfind(_END)
    while end >= 0 and end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail):
        end = tail.rfind(_END, 0, end)  # a signature inside the comment
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP package, or a truncated one")
    *_, count, size, offset, _ = struct.unpack_from(_END_FORMAT, tail, end + 4)
    if (count == _FULL16 or size == _FULL32 or offset == _FULL32) and tail[end - 20:end - 16] == _LOCATOR64:
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        record = file.read(56)
        if record[:4] != _END64:
            raise ValueError("the ZIP64 locator points to no ZIP64 directory end")
        *_, count, size, offset = struct.unpack_from(_END64_FORMAT, record, 4)
    file.seek(offset)
    directory, at, members = file.read(size), 0, []
    for _ in range(count):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("damaged central directory")
        (_, _, flags, method, _, _, _, packed, plain, name, extra, comment, _, _, _, header) = struct.unpack_from(
            _ENTRY_FORMAT, directory, at + 4)
        at += 46
        label = directory[at:at + name].decode("utf-8" if flags & 0x800 else "cp437")
        field, stop = at + name, at + name + extra
        while field + 4 <= stop:
            kind, width = struct.unpack_from("<2H", directory, field)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", directory, field + 4))
                plain = next(wide) if plain == _FULL32 else plain
                packed = next(wide) if packed == _FULL32 else packed
                header = next(wide) if header == _FULL32 else header
            field += 4 + width
        at = stop + comment
        members.append(Member(label, method == 0, packed, header))
    return members


def data_offset(file: BinaryIO, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    file.seek(member.header)
    local = file.read(30)
    if local[:4] != _LOCAL:
        raise ValueError(f"damaged header of {member.name}")
    return member.header + 30 + sum(struct.unpack_from("<2H", local, 26))

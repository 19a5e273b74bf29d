"""WARC 1.1 records in Zstandard frames, per the IIPC's "Zstandard Compression for WARC Files".

An archive may begin with a skippable frame containing a compression dictionary. Each record is
stored in its own frame, so it can be decoded independently and corruption stays isolated to it.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

MAX_RECORD_BYTES = 1 << 30

# Magic numbers for a data frame, any skippable frame (without the low four bits), and the
# skippable frame that contains the dictionary.
_DATA_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC = 0x184D2A5
_DICTIONARY_MAGIC = 0x184D2A5D
_BREAK, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Required header fields and the patterns their values must match.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"[\w-]+"),
    "warc-record-id": re.compile(r"<\w[\w+.-]*:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_TYPES_REQUIRING_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record, or a placeholder with ``error`` set if it could not be read.

    Attributes:
        offset: Byte offset of the record's frame in the archive.
        fields: WARC header fields, with lowercase names.
        http_fields: HTTP header fields, with lowercase names, if the block is an HTTP message.
        payload: The content block, excluding any HTTP header.
    """

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    http_fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return _BLANK_LINE.join([header.encode(), block, b""])


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the leading skippable frame for an archive compressed with ``dictionary``."""
    content = zstandard.compress(dictionary.as_bytes())
    return (
        _DICTIONARY_MAGIC.to_bytes(4, "little")
        + len(content).to_bytes(4, "little")
        + content
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream and validate an archive's records, keeping one in memory at a time.

    An invalid record yields an error record and reading continues. Corrupt framing or a corrupt
    dictionary makes the rest of the archive unreadable, so it yields a final error record.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := archive.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _DATA_MAGIC:
                yield _decode_record(
                    offset, _read_data_frame(archive, magic_bytes), decompressor
                )
            elif magic >> 4 == _SKIPPABLE_MAGIC:
                content = _read_exactly(
                    archive, int.from_bytes(_read_exactly(archive, 4), "little")
                )
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content)
            else:
                raise WarcError("no Zstandard frame begins here")
            offset = archive.tell()
    except (WarcError, zstandard.ZstdError) as error:
        yield Record(offset, error=str(error))


def _read_exactly(archive: BinaryIO, n_bytes: int) -> bytes:
    if n_bytes > MAX_RECORD_BYTES or len(data := archive.read(n_bytes)) < n_bytes:
        raise WarcError("the archive ends inside a frame")
    return data


def _read_data_frame(archive: BinaryIO, magic_bytes: bytes) -> bytes:
    """Read a complete frame, parsing its block headers to find where it ends (RFC 8878)."""
    header = magic_bytes + _read_exactly(archive, 1)
    header += _read_exactly(archive, zstandard.frame_header_size(header) - len(header))
    parts, is_last = [header], False
    while not is_last:
        parts.append(_read_exactly(archive, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        parts.append(_read_exactly(archive, 1 if is_rle_block else block_header >> 3))
    parts.append(
        _read_exactly(archive, 4 * zstandard.get_frame_parameters(header).has_checksum)
    )
    return b"".join(parts)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == _DATA_MAGIC:
        dictionary = _decompress_frame(dictionary, zstandard.ZstdDecompressor())
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress_frame(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    if zstandard.frame_content_size(frame) > MAX_RECORD_BYTES:
        raise WarcError(f"the frame holds over {MAX_RECORD_BYTES} bytes")
    return decompressor.decompress(frame, max_output_size=MAX_RECORD_BYTES)


def _decode_record(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor
) -> Record:
    try:
        version, fields, body = _parse_message(_decompress_frame(frame, decompressor))
        _check_header(version, fields)
        length = int(fields["content-length"])
        if body[length:] != _BLANK_LINE:
            raise WarcError("content-length is not the length of the block")
        payload, http_fields = body[:length], {}
        _check_digest(fields, "warc-block-digest", payload)
        if fields.get("content-type", "").startswith("application/http"):
            _, http_fields, payload = _parse_message(payload)
        if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
            _check_digest(fields, "warc-payload-digest", payload)
        return Record(offset, fields, http_fields, payload)
    except (WarcError, zstandard.ZstdError) as error:
        return Record(offset, error=str(error))


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Return (start line, header fields, body). Header lines without a colon get an empty name."""
    header, _, body = data.partition(_BLANK_LINE)
    unfolded = header.replace(_BREAK + b" ", b" ").replace(_BREAK + b"\t", b" ")
    start_line, *lines = unfolded.decode(errors="replace").split("\r\n")
    parts = (line.partition(":") for line in lines)
    return (
        start_line,
        {colon and name.lower(): value.strip() for name, colon, value in parts},
        body,
    )


def _check_header(version: str, fields: Mapping[str, str]) -> None:
    if version not in _VERSIONS:
        raise WarcError("the record does not begin with a WARC version")
    if "" in fields:
        raise WarcError("a header line is not a named field")
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise WarcError(f"{name} is missing or malformed")
    if fields["warc-type"] in _TYPES_REQUIRING_TARGET and not fields.get(
        "warc-target-uri"
    ):
        raise WarcError("warc-target-uri is missing")
    if fields["warc-type"] == "revisit" and not fields.get("warc-profile"):
        raise WarcError("warc-profile is missing")


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise WarcError(f"{name} does not match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")

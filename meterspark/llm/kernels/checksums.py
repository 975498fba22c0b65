"""Checksum validation for credential formats, used to filter out false positives."""

from __future__ import annotations

import hashlib
import string
import zlib

# The alphabet of each encoding, ordered by digit value, and the Bech32 generator coefficients (BIP 173).
BASE62 = (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = b"qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: bytes) -> bool:
    """Return whether a ``prefix_body`` token ends in the CRC-32 of the rest of its body, as six base-62 digits."""
    body = token.partition(b"_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6])


def is_base58check(token: bytes) -> bool:
    """Return whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    decoded = bytes(len(token) - len(token.lstrip(b"1"))) + number.to_bytes(
        (number.bit_length() + 7) // 8
    )
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(token: bytes) -> bool:
    """Return whether a token (human-readable prefix, ``1``, base-32 data) has a valid Bech32 checksum."""
    prefix, _, digits = token.lower().rpartition(b"1")
    remainder = 1
    for value in [
        *(byte >> 5 for byte in prefix),
        0,
        *(byte & 31 for byte in prefix),
        *map(BECH32.index, digits),
    ]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            remainder ^= coefficient * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: bytes, alphabet: bytes) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** exponent
        for exponent, digit in enumerate(reversed(digits))
    )

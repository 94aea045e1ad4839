"""Checksum validators that rule out false positives when detecting card numbers and credentials."""

from __future__ import annotations

import hashlib
import string
import zlib
from functools import reduce

# The Base62, Base58Check and Bech32 alphabets, and the Bech32 generator from BIP 173.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def passes_luhn(digits: str) -> bool:
    """Check that ``digits`` ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_crc32_base62(token: str) -> bool:
    """Check that the token body, after the last underscore, ends in its six-digit Base62 CRC-32."""
    body = token.rpartition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def passes_base58check(token: str) -> bool:
    """Check that the decoded token ends in the first four bytes of its payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    decoded = value.to_bytes(leading_zeros + (value.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def passes_bech32(token: str) -> bool:
    """Check the Bech32 checksum of ``token``, whose last ``1`` separates the prefix and data."""
    prefix, _, data = token.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    checksum = 1
    for value in [
        *(c >> 5 for c in prefix_bytes),
        0,
        *(c & 31 for c in prefix_bytes),
        *map(BECH32.index, data),
    ]:
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (overflow >> bit & 1)
    return checksum == 1

"""Format-preserving encryption of short symbol sequences, implemented as a Spark expression.

Uses an alternating Feistel network (Black and Rogaway, 2002) with a separate radix per symbol, so the same
cipher handles digits, letters, address octets and day numbers, and the output always has the input's format.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.expressions import let

ROUNDS = 10

# The block size and pad bytes of HMAC-SHA256 (RFC 2104).
BLOCK_BYTES, INNER_PAD, OUTER_PAD = 64, 0x36, 0x5C


class FeistelCipher:
    """A cipher keyed by a secret. A `tweak` selects an independent permutation for each type of value."""

    def __init__(self, secret: str, inverse: bool = False):
        if not secret:
            raise ValueError("The secret must not be empty.")
        key = hashlib.sha256(secret.encode()).digest().ljust(BLOCK_BYTES, b"\0")
        self._inner, self._outer = (
            F.lit(bytes(byte ^ pad for byte in key)) for pad in (INNER_PAD, OUTER_PAD)
        )
        self._direction = -1 if inverse else 1

    def symbols(self, symbols: Column, radices: Column, tweak: Column | str) -> Column:
        """Permute an array of integers, each in the range [0, radix) for its entry in `radices`.

        Rounds alternate between even and odd positions, shifting those symbols by a keyed hash of the other half.
        """

        def apply_round(state: Column, round_num: Column, moduli: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: i % 2 != round_num % 2)
            hash_inputs = (
                F.array_join(values.cast("array<string>"), ",")
                for values in (moduli, fixed_half)
            )
            digest = self._keyed_hash(
                F.concat_ws(";", F.lit(tweak), round_num.cast("string"), *hash_inputs)
            )

            def shift_symbol(symbol: Column, i: Column, seed: Column) -> Column:
                shift = F.pmod(F.xxhash64(seed, i), F.get(moduli, i)) * self._direction
                shifted = F.pmod(symbol + shift, F.get(moduli, i)).cast("int")
                return F.when(i % 2 == round_num % 2, shifted).otherwise(symbol)

            return let(
                digest,
                lambda seed: F.transform(
                    state, lambda symbol, i: shift_symbol(symbol, i, seed)
                ),
            )

        rounds = F.lit(list(range(ROUNDS))[:: self._direction])
        initial = symbols.cast("array<int>")
        return let(
            radices,
            lambda moduli: F.aggregate(
                rounds, initial, lambda state, n: apply_round(state, n, moduli)
            ),
        )

    def characters(
        self,
        text: Column,
        tweak: Column | str,
        digits: str = "0-9",
        letters: str = "a-z",
    ) -> Column:
        """Permute a string of `digits` and lowercase `letters`. Every character stays within its own range."""

        def permute(characters: Column) -> Column:
            bases = F.transform(
                characters,
                lambda c: F.when(c <= "9", ord(digits[0])).otherwise(ord(letters[0])),
            )
            sizes = [ord(last) - ord(first) + 1 for first, _, last in (digits, letters)]
            radices = F.transform(
                characters, lambda c: F.when(c <= "9", sizes[0]).otherwise(sizes[1])
            )
            symbols = self.symbols(
                F.zip_with(characters, bases, lambda c, base: F.ascii(c) - base),
                radices,
                tweak,
            )
            return F.array_join(
                F.zip_with(symbols, bases, lambda symbol, base: F.char(symbol + base)),
                "",
            )

        return let(F.regexp_extract_all(text, F.lit("."), 0), permute)

    def _keyed_hash(self, message: Column) -> Column:
        inner = F.unhex(F.sha2(F.concat(self._inner, message.cast("binary")), 256))
        return F.sha2(F.concat(self._outer, inner), 256)

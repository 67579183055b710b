"""Order MinHash fingerprints implemented as Spark SQL expressions.

Standard MinHash treats a text as a set, so it cannot detect reordered or repeated passages. Order
MinHash tags each k-mer with its occurrence number. Each slot selects the smallest few k-mers under
its own hash function and hashes them together in text order. Two texts match in a slot only if
they share those k-mers in the same order, so similarity decreases with edit distance (Marçais,
DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).

The per-slot hash functions are rotations of a single function: k-mers are placed on a hash ring,
and each slot reads the ring from a different starting point, so all slots share one sort.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_DIGITS = 8

# Each k-mer is packed into a long (hash in the high bits, position in the low) for cheap sorting.
_POSITION_MASK = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated only once, even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), body)[0]


def _unpack_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(~_POSITION_MASK).cast("long"))


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return _unpack_hash(kmer_hash).bitwiseOR(position)


def _binary_search_strides(values: Column) -> Column:
    """Return the descending power-of-two strides for a binary search over ``values``."""
    powers = F.array(*[F.lit(1 << bit) for bit in reversed(range(31))])
    return F.filter(powers, lambda power: power <= F.size(values))


def _count_below(sorted_values: Column, strides: Column, limit: Column) -> Column:
    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + stride - 1) < limit, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def _build_hash_ring(kmers: Column, strides: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence number, then sort by the new hash."""

    def rehash(kmer: Column, index: Column) -> Column:
        is_repeat = F.get(kmers, index - 1) >= _unpack_hash(kmer)
        occurrence = F.when(
            is_repeat, index - _count_below(kmers, strides, _unpack_hash(kmer))
        ).otherwise(0)
        return _pack_kmer(
            F.xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
        )

    return F.sort_array(F.transform(kmers, rehash))


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash scheme: ``slots`` tuples of ``tuple_size`` k-mers of ``kmer_size`` tokens.

    Text is split on the ``separator`` regex, into words by default or characters if it is empty.
    Fingerprints are only comparable if they were computed with the same settings.
    """

    kmer_size: int = 2
    tuple_size: int = 2
    slots: int = 64
    separator: str = r"\s+"

    def __post_init__(self) -> None:
        if min(self.kmer_size, self.tuple_size, self.slots) < 1:
            raise ValueError("kmer_size, tuple_size and slots must be at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text, with ``SLOT_DIGITS`` hex digits per slot.

        Null is treated as empty. Text with no tokens, or fewer than ``kmer_size``, is one k-mer.
        """
        tokens = F.array_remove(
            F.split(F.coalesce(text, F.lit("")), self.separator), ""
        )
        return _let(
            _let(
                F.transform(tokens, lambda token: F.xxhash64(token)), self._sorted_kmers
            ),
            lambda kmers: _let(
                _binary_search_strides(kmers),
                lambda strides: _let(
                    _build_hash_ring(kmers, strides),
                    lambda ring: self._read(ring, strides),
                ),
            ),
        )

    def _sorted_kmers(self, tokens: Column) -> Column:
        def build_kmer(start: Column) -> Column:
            kmer_tokens = [
                F.get(tokens, start + offset) for offset in range(self.kmer_size)
            ]
            return _pack_kmer(F.xxhash64(*kmer_tokens), start)

        last_start = F.greatest(F.size(tokens) - self.kmer_size, F.lit(0))
        return F.sort_array(F.transform(F.sequence(F.lit(0), last_start), build_kmer))

    def _read(self, ring: Column, strides: Column) -> Column:
        def select_in_text_order(start: Column) -> Column:
            indices = F.sequence(
                start, start + F.least(F.size(ring), F.lit(self.tuple_size)) - 1
            )
            selected_kmers = F.transform(
                indices, lambda index: ring[index % F.size(ring)]
            )
            unpacked_kmers = F.transform(
                selected_kmers,
                lambda kmer: F.struct(
                    _unpack_position(kmer), _unpack_hash(kmer).alias("hash")
                ),
            )
            return F.sort_array(unpacked_kmers)["hash"]

        def hash_slot(point: Column) -> Column:
            slot_hash = F.xxhash64(
                point, _let(_count_below(ring, strides, point), select_in_text_order)
            )
            digits = F.hex(F.shiftrightunsigned(slot_hash, 64 - 4 * SLOT_DIGITS))
            return F.lpad(digits, SLOT_DIGITS, "0")

        points = [
            (2**64 * n // self.slots - 2**63) & ~_POSITION_MASK
            for n in range(self.slots)
        ]
        start_points = F.array(*[F.lit(point).cast("long") for point in points])
        return F.lower(F.array_join(F.transform(start_points, hash_slot), ""))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, null if either side is null."""

    def compute_match_ratio(pair: Column) -> Column:
        def slot_matches(start: Column) -> Column:
            left_slot, right_slot = (
                F.substring(pair[side], start, SLOT_DIGITS) for side in (0, 1)
            )
            return (left_slot == right_slot).cast("int")

        starts = F.sequence(F.lit(1), F.length(pair[0]), F.lit(SLOT_DIGITS))
        return F.aggregate(
            starts, F.lit(0), lambda acc, start: acc + slot_matches(start)
        ) / F.size(starts)

    return _let(F.array(left.cast("binary"), right.cast("binary")), compute_match_ratio)


def fingerprint_documents(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids."""
    return docs.select("doc_id", scheme.fingerprint(F.col("text")).alias("fingerprint"))

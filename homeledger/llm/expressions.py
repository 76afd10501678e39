"""Column expressions shared by the text operators. All run in near-linear time in the row size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum decision rows (under 100 bytes each) to broadcast. Larger tables use a shuffle join.
BROADCAST_DECISIONS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element of each array function that uses it.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Literal replacement is ten times as fast as a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column, data_type: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with the Hillis-Steele stride-doubling algorithm."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            _powers_of_two(F.size(initial)), initial, scan_step
        ),
    )


def count_below(sorted_values: Column, bound: Column) -> Column:
    """Count the elements less than ``bound`` in an ascending array, using binary search."""

    def search_step(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + step - 1) < bound, count + step
        ).otherwise(count)

    return F.aggregate(
        F.reverse(_powers_of_two(F.size(sorted_values))), F.lit(0), search_step
    )


def _powers_of_two(limit: Column) -> Column:
    powers = F.expr(f"array({', '.join(str(2**power) for power in range(31))})")
    return F.slice(powers, 1, F.length(F.bin(limit)))


def tag(digest: Column, position: Column) -> Column:
    """Pack 32 bits of a hash into the high half of a long, and a position into the low half.

    Spark sorts longs much faster than structs, especially in their own column, outside ``let``.
    """
    return F.shiftleft(digest, 32).bitwiseOR(position.cast("long"))


def sorted_ngrams(tokens: Column, n: int, count: Column) -> Column:
    """Return the sorted tags of the first ``count`` n-grams, truncating any that overrun the end."""
    shifted = (F.slice(tokens, offset + 1, count) for offset in range(n))
    return F.sort_array(
        F.transform(F.arrays_zip(*shifted), lambda ngram, i: tag(F.xxhash64(ngram), i))
    )


def tag_hash(tagged: Column) -> Column:
    return F.shiftright(tagged, 32)


def tag_position(tagged: Column) -> Column:
    return tagged.bitwiseAND(2**32 - 1).cast("int")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``.

    ``spans`` must be structs with ``byte_start`` and ``byte_end``, sorted by start offset.
    Overlapping spans are merged and use the first span's replacement.
    """

    def splice(data: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(data, start + 1, end - start).cast("string")

        def replace_span(span: Column, i: Column) -> Column:
            prefix = slice_text(max_ends[i], span["byte_start"])
            return F.when(
                span["byte_start"] >= max_ends[i], F.concat(prefix, replacement(span))
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(data))
        return F.concat_ws("", F.transform(spans, replace_span), suffix)

    ends = F.array_prepend(prefix_scan(spans["byte_end"], F.greatest), 0)
    spliced = let(
        sanitize_text(text).cast("binary"),
        lambda data: let(ends, lambda max_ends: splice(data, max_ends)),
    )
    return F.when(F.size(spans) > 0, spliced).otherwise(text)


def row_key(doc_id: Column, *content: Column) -> Column:
    """Build a join key whose content hash distinguishes rows with null or duplicate ids."""
    return F.struct(doc_id.alias("id"), F.xxhash64(*content).alias("content"))


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate

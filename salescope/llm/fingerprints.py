"""Fingerprints for finding the paragraphs that differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of paragraph
digests. Each digest is inserted into one cell in each of three sub-tables. Subtracting two
fingerprints cancels any number of shared paragraphs. The difference is decoded by peeling: a pure
cell holds exactly one digest, and removing that digest from its other cells exposes more pure
cells. If peeling stalls, the comparison is retried with larger tables.

A paragraph is a line trimmed of ASCII whitespace. Blank lines, order and duplicates are ignored,
and null text has no paragraphs. All operations are row-level Spark SQL expressions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import ColumnOrName
from salescope.llm.documents import null_to_empty, pack_row, unpack_row

# Cells per fingerprint sub-table. Three sub-tables of this width decode up to about 60 differences.
WIDTH = 32

_SUB_TABLES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**40
_MAX_PEELING_ROUNDS = 32


def paragraph_digests(text: ColumnOrName) -> Column:
    """Return the XXH64 digest of each distinct paragraph in the text."""
    whitespace = F.lit(" \t\x0b\x0c\r")
    lines = F.transform(
        F.split(null_to_empty(text), "\n"), lambda line: F.btrim(line, whitespace)
    )
    paragraphs = F.filter(lines, lambda line: line != "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: ColumnOrName, width: int = WIDTH) -> Column:
    """Return a fingerprint string of at most ``3 * width`` cells, empty for null or blank text."""
    return _serialize_cells(_sketch(paragraph_digests(text), F.lit(width)))


def compare_fingerprints(
    old: ColumnOrName, new: ColumnOrName, width: int = WIDTH
) -> Column:
    """Decode the ``removed`` and ``added`` digests using only two stored fingerprints.

    The result covers all differences if ``complete`` is true; otherwise use ``compare_versions``.
    """
    return _peel_cells(
        _subtract_cells(_deserialize_cells(old), _deserialize_cells(new)), F.lit(width)
    )


def compare_versions(
    df: DataFrame, base_col: str, other_cols: Sequence[str], width: int = WIDTH
) -> DataFrame:
    """Compare the text in ``base_col`` with each of ``other_cols``, row by row.

    Adds ``<column>_fingerprint`` for all of them, and ``<column>_difference`` for ``other_cols``:

    - ``removed`` and ``added``: digests of the paragraphs in only one version, sorted ascending;
    - ``width``: the first table width that decoded completely, quadrupling on each retry;
    - ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty.

    Tables are sparse, so the cost of a retry does not grow with its width, and long texts are
    compared in full. All rows, including duplicates, and all columns are preserved, except that
    new columns replace existing ones of the same name. Empty input returns no rows.
    """
    text_cols = [base_col, *other_cols]
    digest_cols = [f"digests_{i}" for i in range(len(text_cols))]
    cell_cols = [f"cells_{i}" for i in range(len(text_cols))]
    sketched_df = (
        df.select(pack_row(df), *map(paragraph_digests, text_cols))
        .toDF("row", *digest_cols)
        .select("*", *(_sketch(F.col(name), F.lit(width)) for name in digest_cols))
        .toDF("row", *digest_cols, *cell_cols)
    )
    digest_cols, cell_cols = list(map(F.col, digest_cols)), list(map(F.col, cell_cols))

    new_cols = {
        f"{name}_fingerprint": _serialize_cells(cells)
        for name, cells in zip(text_cols, cell_cols, strict=True)
    }
    for i, name in enumerate(other_cols, start=1):
        initial_diff = _subtract_cells(cell_cols[0], cell_cols[i])
        new_cols[f"{name}_difference"] = _decode_difference(
            digest_cols[0], digest_cols[i], initial_diff, width
        )
    return unpack_row(sketched_df, new_cols)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    """Build a cell from its index, signed digest count, XOR of digests and XOR of checksums."""
    return _named_struct(place=index, n=count, digests=digest_xor, checks=checksum_xor)


def _cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Return the three cell updates that insert (``sign=1``) or delete (``-1``) each digest."""

    def build_updates(digest: Column) -> Column:
        indices = (
            table * width + F.pmod(F.xxhash64(digest, F.lit(table)), width)
            for table in range(_SUB_TABLES)
        )
        count = F.lit(sign).cast("bigint")
        return F.array(
            *(_cell(index, count, digest, F.xxhash64(digest)) for index in indices)
        )

    return F.flatten(F.transform(digests, build_updates))


def _sum_cells(updates: Column) -> Column:
    """Sum the updates by cell index and drop empty cells."""

    def merge_cells(acc: Column, cell: Column) -> Column:
        digest_xor = acc.digests.bitwiseXOR(cell.digests)
        checksum_xor = acc.checks.bitwiseXOR(cell.checks)
        return _cell(acc.place, acc.n + cell.n, digest_xor, checksum_xor)

    def sum_runs(sorted_updates: Column) -> Column:
        def sum_range(start: Column, end: Column) -> Column:
            rest = F.slice(sorted_updates, start + 2, end - start - 1)
            return F.when(
                end > start, F.aggregate(rest, sorted_updates[start], merge_cells)
            )

        boundaries = F.filter(
            F.sequence(F.lit(0), F.size(sorted_updates)),
            lambda i: ~F.get(sorted_updates, i).place.eqNullSafe(
                F.get(sorted_updates, i - 1).place
            ),
        )
        return _let(
            boundaries,
            lambda offsets: F.zip_with(
                offsets, F.slice(offsets, 2, F.size(offsets)), sum_range
            ),
        )

    totals = _let(F.sort_array(updates), sum_runs)
    return F.filter(
        totals, lambda cell: (cell.n != 0) | (cell.digests != 0) | (cell.checks != 0)
    )


def _sketch(digests: Column, width: Column) -> Column:
    return _sum_cells(_cell_updates(digests, 1, width))


def _subtract_cells(old: Column, new: Column) -> Column:
    negated = F.transform(
        new, lambda cell: _cell(cell.place, -cell.n, cell.digests, cell.checks)
    )
    return _sum_cells(F.concat(old, negated))


def _peel_cells(cells: Column, width: Column) -> Column:
    """Decode a difference table by peeling pure cells until none remain, up to the round limit."""

    def get_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells, lambda c: (c.n == sign) & (c.checks == F.xxhash64(c.digests))
        )
        return F.array_distinct(pure_cells.digests)

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            inverse_updates = _cell_updates(decoded.removed, -1, width), _cell_updates(
                decoded.added, 1, width
            )
            return _named_struct(
                cells=_sum_cells(F.concat(state.cells, *inverse_updates)),
                removed=F.concat(state.removed, decoded.removed),
                added=F.concat(state.added, decoded.added),
                stuck=F.size(decoded.removed) + F.size(decoded.added) == 0,
            )

        decoded = _named_struct(
            removed=get_pure_digests(state.cells, 1),
            added=get_pure_digests(state.cells, -1),
        )
        is_finished = state.stuck | (F.size(state.cells) == 0)
        return F.when(is_finished, state).otherwise(_let(decoded, remove_digests))

    def finalize(state: Column) -> Column:
        removed = F.sort_array(state.removed)
        added = F.sort_array(state.added)
        return _named_struct(
            removed=removed, added=added, complete=F.size(state.cells) == 0
        )

    initial_state = _named_struct(
        cells=cells,
        removed=_empty_digests(),
        added=_empty_digests(),
        stuck=F.lit(False),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEELING_ROUNDS)), initial_state, peel, finalize
    )


def _decode_difference(
    old: Column, new: Column, initial_diff: Column, initial_width: int
) -> Column:
    """Decode the difference of two digest arrays, retrying with wider tables until complete."""
    widths = [initial_width]
    while widths[-1] < _MAX_WIDTH:
        widths.append(widths[-1] * _WIDTH_GROWTH_FACTOR)

    def try_decode(state: Column, width: Column) -> Column:
        resized_diff = _sum_cells(
            F.concat(_cell_updates(old, 1, width), _cell_updates(new, -1, width))
        )
        cells = F.when(width == initial_width, initial_diff).otherwise(resized_diff)
        next_state = _named_struct(found=_peel_cells(cells, width), width=width)
        return F.when(state.found.complete, state).otherwise(next_state)

    def finalize(state: Column) -> Column:
        removed = state.found.removed
        added = state.found.added
        intersection_size = F.size(old) - F.size(removed)
        union_size = F.size(old) + F.size(added)
        jaccard = F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))
        result = _named_struct(
            removed=removed, added=added, width=state.width, likeness=jaccard
        )
        return F.when(state.found.complete, result)

    empty_result = _named_struct(
        removed=_empty_digests(), added=_empty_digests(), complete=F.lit(False)
    )
    initial_state = _named_struct(found=empty_result, width=F.lit(0).cast("bigint"))
    return F.aggregate(
        F.lit(widths).cast("array<bigint>"), initial_state, try_decode, finalize
    )


def _empty_digests() -> Column:
    return F.array().cast("array<bigint>")


def _serialize_cells(cells: Column) -> Column:
    """Serialize non-empty cells as space-separated ``place:n:digests:checks`` in hexadecimal."""

    def format_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":", *map(F.hex, (cell.place, cell.n, cell.digests, cell.checks))
        )

    return F.array_join(F.transform(cells, format_cell), " ")


def _deserialize_cells(serialized: ColumnOrName) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _cell(*(F.conv(fields[i], 16, -10).cast("bigint") for i in range(4)))

    entries = F.array_remove(F.split(null_to_empty(serialized), " "), "")
    return F.transform(entries, lambda entry: _let(F.split(entry, ":"), parse_cell))

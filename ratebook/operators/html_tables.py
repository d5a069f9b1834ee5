"""HTML table cell parsing, the only extraction step that runs outside the JVM.

Pages are scanned where they are read, one batch at a time, with Arrow and NumPy kernels. Cell
contents are interpreted downstream in Spark expressions.

The scan splits pages into *tokens*, each a tag or comment plus its trailing text, and finds the
token that closes each element. An element's content is then a contiguous range of tokens.

Nested cells duplicate text and nested tables duplicate cells, so a small page can expand to
gigabytes. Each token and cell is therefore stored once, and text is copied only for the requested
cells, in bounded chunks.
"""

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ratebook.balance import repartition_small_input

TABLE_TYPE = StructType(
    [StructField(name, ArrayType(StringType())) for name in ("colspans", "texts")]
)
TABLES_FIELD = StructField("tables", ArrayType(TABLE_TYPE))
SPANS_FIELD = StructField("spans", ArrayType(StringType()))
CELL_SCHEMA = (
    "page_id bigint, table_idx int, cell_idx int, colspan string, cell_text string"
)

# Small chunks bound memory usage and let the JVM process one while the next is scanned.
BYTES_PER_STEP = 4 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-cell overhead in a chunk, excluding the cell's text.
CELL_BYTES = 32
# Vectorized tag matching stops when a pass finds fewer than this many pairs per remaining tag.
FEWEST_PAIRS = 1 / 16

# Elements that never stay open: void elements and those whose content is skipped.
LEAF_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)

# Lookup table of the bytes that start markup when they follow "<". Any other "<" is text.
_STARTS_MARKUP = np.array(
    [chr(byte) in string.ascii_letters + "/!?" for byte in range(256)]
)

# Matches a script or style with its content, a start tag, a comment, or other markup up to ">".
# Each may be truncated at the end of the page.
_IN_TAG = r"""(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?: (script|style) (?:\s{_IN_TAG})? (?<!/)> .*? (?:</\1\s*+>|\Z)
            | [a-z] {_IN_TAG} >?
            | !-- .*? (?:-->|\Z)
            | [^>]*+ >? )""".encode(),
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)(.*)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_TAG_TYPE = pa.struct(
    {
        "name": pa.string(),
        "opens": pa.bool_(),
        "closes": pa.bool_(),
        "colspan": pa.string(),
    }
)


class CellFilter(NamedTuple):
    """Specifies which cells a caller uses, to avoid repeatedly copying text from unclosed cells.

    Attributes:
        is_read: whether the caller treats a value with this text differently from an empty one.
        key_colspan: the minimum column span that marks a cell as a record key.
        n_leading: the number of leading keys the caller always reads in each table. A later key
            is read only if its record's first value is read.
    """

    is_read: Callable[[str], bool]
    key_colspan: int
    n_leading: float

    def is_plain_key(self, colspan: str) -> bool:
        """Return whether a column span contains only digits and is large enough to mark a key."""
        return (
            bool(re.fullmatch("[0-9]{1,9}", colspan))
            and int(colspan) >= self.key_colspan
        )


class _HtmlTokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of pages.

    Most tokens repeat many times, so each distinct token is stored and parsed once.

    Attributes:
        markups: the markup of each distinct token, as bytes.
        texts: the text of each distinct token, as bytes.
        ids: all tokens in document order, as indices into ``markups`` and ``texts``.
        page_starts: each page's start offset in ``ids``, followed by the last page's end offset.
    """

    markups: pa.Array
    texts: pa.Array
    ids: np.ndarray
    page_starts: np.ndarray


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def _slice_by_offsets(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _map_distinct(
    function: Callable, values: pa.Array, result_type: pa.DataType
) -> pa.Array:
    """Apply a Python function to an array, calling it once for each distinct value."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array(map(function, distinct), result_type).take(encoded.indices)


def _is_unfinished(markup: bytes) -> bool:
    return _MARKUP.match(markup + b" ").end() > len(markup)


def _tokenize_pages(html: pa.Array) -> _HtmlTokens:
    """Split pages into tokens, prepending an empty comment to mark the start of each page."""
    pages = pc.binary_join_element_wise("<!>", html.cast(pa.string()).fill_null(""), "")
    data = pages.buffers()[2]
    page_offsets = _offsets(pc.binary_length(pages).to_numpy())
    html_bytes = np.frombuffer(data, np.uint8, count=page_offsets[-1])
    brackets = np.flatnonzero(html_bytes[:-1] == ord("<"))
    starts = np.append(
        brackets[_STARTS_MARKUP[html_bytes[1:][brackets]]], len(html_bytes)
    )
    tokens = _slice_by_offsets(data, starts).dictionary_encode()
    parts = pc.extract_regex(tokens.dictionary, "(?s)^(?P<markup>[^>]*>?)(?P<text>.*)")
    ids = np.array(tokens.indices, np.int64)

    # Scripts, styles, and comments or attributes containing brackets extend past the first ">".
    # Reparse these rare cases individually and blank out the spurious tokens inside them.
    is_incomplete = np.array(
        _map_distinct(_is_unfinished, parts.field("markup"), pa.bool_())
    )
    incomplete_indices = np.flatnonzero(is_incomplete[ids])
    page_ends = page_offsets[
        page_offsets.searchsorted(starts[incomplete_indices], "right")
    ]
    reparsed = [(b"", b"")]
    blank_id = len(parts)
    next_idx = 0
    for idx, page_end in zip(incomplete_indices.tolist(), page_ends.tolist()):
        if idx >= next_idx:
            markup = _MARKUP.match(data, starts[idx], page_end)
            next_idx = starts.searchsorted(markup.end())
            ids[idx] = len(parts) + len(reparsed)
            ids[idx + 1 : next_idx] = blank_id
            reparsed.append(
                (markup[0], html_bytes[markup.end() : starts[next_idx]].tobytes())
            )

    markups, texts = pa.concat_arrays([parts, pa.array(reparsed, parts.type)]).flatten()
    return _HtmlTokens(markups, texts, ids, starts.searchsorted(page_offsets))


def _parse_tag(markup: bytes) -> tuple[str, bool, bool, str | None]:
    """Parse markup into ``_TAG_TYPE``. Self-closing tags open and close; comments do neither."""
    tag = _TAG.fullmatch(markup.decode())
    if not tag or tag[2].lower() in LEAF_TAGS:
        return "", False, False, None
    is_end = bool(tag[1])
    name = tag[2].lower()
    attributes = tag[3]
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    colspan = values.get("colspan")
    closes = is_end or _ATTRIBUTE.sub(" ", attributes).endswith("/")
    return name, not is_end, closes, colspan and unescape(colspan)


def _find_closing_tokens(tags: np.ndarray, page_starts: np.ndarray) -> np.ndarray:
    """Return the closing token index for each start tag. Other tokens map to their own index.

    ``tags`` encodes a start tag as a positive ID, the corresponding end tag as its negative, and
    a token that does not affect nesting as 0.
    """
    closing_indices = np.arange(len(tags), dtype=np.int32)
    tags = np.append(tags, np.int32(0))
    affects_nesting = tags != 0
    affects_nesting[page_starts] = True
    pending_indices = np.flatnonzero(affects_nesting)
    pending_tags = tags.take(pending_indices)

    # A start tag directly followed by its end tag is always a pair. Removing these pairs one
    # nesting level at a time leaves mostly unclosed elements and unmatched end tags.
    while True:
        is_pair = (pending_tags[:-1] > 0) & (pending_tags[:-1] == -pending_tags[1:])
        pairs = np.flatnonzero(is_pair)
        if len(pairs) < len(pending_indices) * FEWEST_PAIRS:
            break
        closing_indices[pending_indices.take(pairs)] = pending_indices[1:].take(pairs)
        unpaired = np.flatnonzero(
            ~(np.append(is_pair, False) | np.append(False, is_pair))
        )
        pending_indices = pending_indices.take(unpaired)
        pending_tags = pending_tags.take(unpaired)

    # Match the remaining tags with a stack. Here 0 is a page boundary and closes all open elements.
    open_elements, n_open = [], Counter()
    for idx, tag in zip(pending_indices.tolist(), pending_tags.tolist()):
        if tag > 0:
            open_elements.append((tag, idx))
            n_open[tag] += 1
        elif tag == 0 or n_open[-tag]:
            closed_tag = None
            while open_elements and closed_tag != -tag:
                closed_tag, start_idx = open_elements.pop()
                closing_indices[start_idx] = idx
                n_open[closed_tag] -= 1
    return closing_indices


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = _offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _steps(sizes: np.ndarray) -> Iterator[slice]:
    """Slice rows into chunks of about ``BYTES_PER_STEP`` bytes. Oversized rows are not split."""
    chunk_ids = _offsets(sizes)[:-1] // BYTES_PER_STEP
    _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


class _TableScan:
    """Index of the tables and ``td`` elements across a batch of pages, in document order.

    Attributes:
        page: each table's page index.
        table_idx: each table's index within its page.
        first_td: the index of each table's first ``td``.
        n_cells: the number of ``td`` elements in each table.
        colspans: each ``td``'s column span.
        text_sizes: each ``td``'s text size in bytes.
    """

    def __init__(self, html: pa.Array) -> None:
        tokens = _tokenize_pages(html)
        parsed_tags = _map_distinct(_parse_tag, tokens.markups, _TAG_TYPE)
        names, opens, closes, colspans = parsed_tags.flatten()
        name_ids = np.array(names.dictionary_encode().indices) + 1
        tags = name_ids * np.subtract(opens, closes, dtype=np.int32)
        closing_indices = _find_closing_tokens(tags[tokens.ids], tokens.page_starts)

        def find_start_tags(name: str) -> np.ndarray:
            return np.flatnonzero(
                np.array(pc.and_(opens, pc.equal(names, name)))[tokens.ids]
            )

        tables = find_start_tags("table")
        tds = find_start_tags("td")
        self._is_null = html.is_null()
        self._page_tables = tables.searchsorted(tokens.page_starts)
        self._page_tds = tds.searchsorted(tokens.page_starts)
        self.page = np.repeat(np.arange(len(html)), np.diff(self._page_tables))
        self.table_idx = np.arange(len(tables)) - self._page_tables[self.page]
        self.first_td = tds.searchsorted(tables)
        self.n_cells = tds.searchsorted(closing_indices[tables]) - self.first_td
        self.colspans = colspans.take(tokens.ids[tds])
        self._holds_cells = (
            np.append(tds, len(closing_indices))[1:] < closing_indices[tds]
        )

        texts = tokens.texts.cast(pa.large_string())
        is_escaped = pc.match_substring(texts, "&")
        unescaped = _map_distinct(unescape, texts.filter(is_escaped), texts.type)
        trimmed = pc.utf8_trim_whitespace(
            pc.replace_with_mask(texts, is_escaped, unescaped)
        )
        # Arrow stores strings contiguously, so any range of them is already concatenated.
        _, offsets, data = trimmed.take(tokens.ids).buffers()
        self._text = np.frombuffer(data, np.uint8)
        offsets = np.frombuffer(offsets, np.int64)
        self._text_starts = offsets[tds]
        self.text_sizes = offsets[closing_indices[tds]] - offsets[tds]

    def texts(self, tds: np.ndarray) -> pa.Array:
        """Return each given cell's text, with its tokens unescaped, trimmed and concatenated."""
        sizes = self.text_sizes[tds]
        views = pa.LargeListViewArray.from_arrays(
            self._text_starts[tds], sizes, self._text
        )
        return _slice_by_offsets(
            pa.py_buffer(views.flatten().to_numpy()), _offsets(sizes)
        ).cast(pa.string())

    def spans(self) -> pa.Array:
        """Return the non-null column spans of all cells inside tables, grouped by page."""
        n_tds = len(self.colspans)
        starts = self.first_td
        ends = self.first_td + self.n_cells
        depth_deltas = np.bincount(starts, minlength=n_tds + 1) - np.bincount(
            ends, minlength=n_tds + 1
        )
        tds = np.flatnonzero(
            (depth_deltas.cumsum()[:-1] > 0) & np.array(self.colspans.is_valid())
        )
        return pa.ListArray.from_arrays(
            tds.searchsorted(self._page_tds), self.colspans.take(tds)
        )

    def narrow_to_records(self, table_indexes: Sequence[int]) -> None:
        """Drop cells before the first column span in the given tables, and empty all others."""
        colspan_tds = np.append(
            np.flatnonzero(self.colspans.is_valid()), len(self.colspans)
        )
        ends = self.first_td + self.n_cells
        self.first_td = np.minimum(
            colspan_tds[colspan_tds.searchsorted(self.first_td)], ends
        )
        self.n_cells = (ends - self.first_td) * np.isin(self.table_idx, table_indexes)

    def blank_unread(self, reader: CellFilter) -> None:
        """Blank out key and value cells that contain nested cells and are unused by ``reader``."""

        def is_read(td: int) -> bool:
            text = self._text[self._text_starts[td] :][: self.text_sizes[td]]
            return reader.is_read(str(text, "utf8"))

        tds = _ranges(self.first_td, self.n_cells)
        for td in tds[(self._holds_cells & np.array(self.colspans.is_null()))[tds]]:
            if not is_read(td):
                self.text_sizes[td] = 0

        colspans = self.colspans.fill_null("")
        is_key = np.array(_map_distinct(reader.is_plain_key, colspans, pa.bool_()))
        n_keys_before = _offsets(is_key)
        record_idx = n_keys_before[tds] - np.repeat(
            n_keys_before[self.first_td], self.n_cells
        )
        is_unclosed_key = (is_key & self._holds_cells)[tds]
        # A key shared by nested tables is kept if it is a leading key in any of them.
        for td in np.setdiff1d(
            tds[is_unclosed_key], tds[is_unclosed_key & (record_idx < reader.n_leading)]
        ):
            if is_key[td + 1] or not is_read(td + 1):
                self.text_sizes[td] = 0

    def tables(self) -> Iterator[tuple[slice, pa.Array]]:
        """Yield page slices with their ``TABLES_FIELD`` values, chunked by output size."""
        cell_offsets = _offsets(self.text_sizes + CELL_BYTES)
        table_sizes = (
            cell_offsets[self.first_td + self.n_cells] - cell_offsets[self.first_td]
        )
        for page_slice in _steps(np.diff(_offsets(table_sizes)[self._page_tables])):
            bounds = self._page_tables[page_slice.start : page_slice.stop + 1]
            n_cells = self.n_cells[bounds[0] : bounds[-1]]
            tds = _ranges(self.first_td[bounds[0] : bounds[-1]], n_cells)
            cell_arrays = self.colspans.take(tds), self.texts(tds)
            table_arrays = [
                pa.ListArray.from_arrays(_offsets(n_cells), values)
                for values in cell_arrays
            ]
            tables = pa.StructArray.from_arrays(table_arrays, TABLE_TYPE.names)
            is_null = pa.concat_arrays([self._is_null[page_slice]])
            yield page_slice, pa.ListArray.from_arrays(
                bounds - bounds[0], tables, mask=is_null
            )

    def cells(self, page_ids: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield record batches of ``CELL_SCHEMA`` rows, chunked by output size."""
        for table_slice in _steps(self.n_cells * CELL_BYTES):
            tds = _ranges(self.first_td[table_slice], self.n_cells[table_slice])
            table_indices = np.repeat(
                np.arange(table_slice.start, table_slice.stop),
                self.n_cells[table_slice],
            )
            for cell_slice in _steps(self.text_sizes[tds] + CELL_BYTES):
                chunk_tables = table_indices[cell_slice]
                chunk_tds = tds[cell_slice]
                columns = {
                    "page_id": page_ids.take(self.page[chunk_tables]),
                    "table_idx": self.table_idx[chunk_tables].astype(np.int32),
                    "cell_idx": (chunk_tds - self.first_td[chunk_tables]).astype(
                        np.int32
                    ),
                    "colspan": self.colspans.take(chunk_tds),
                    "cell_text": self.texts(chunk_tds),
                }
                yield pa.record_batch(columns)


def _scans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _TableScan]]:
    for batch in batches:
        for page_slice in _steps(
            pc.binary_length(batch["html"]).fill_null(0).to_numpy()
        ):
            yield batch[page_slice], _TableScan(batch["html"][page_slice])


def _map_pages(
    pages: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Repair invalid UTF-8 and apply ``function`` to Arrow batches of about ``BYTES_PER_STEP``.

    By default, Spark sends up to 10,000 pages per batch, and a worker holds two batches in memory.
    The batch size limit is read at execution time, so it is left set on the session. An existing
    session limit is not overridden.
    """
    conf = pages.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BYTES_PER_STEP)
    return (
        repartition_small_input(pages)
        .withColumn("html", F.make_valid_utf8("html"))
        .mapInArrow(function, schema)
    )


def find_tables(
    pages: DataFrame,
    keep_html: bool = False,
    records_of: Sequence[int] | None = None,
    reader: CellFilter | None = None,
) -> DataFrame:
    """Replace ``html`` with ``tables``: each table's ``colspans`` and ``texts``, in document order.

    Both arrays have one entry per descendant ``td``, so the cells of a nested table also appear in
    its enclosing tables. A cell's text fragments are trimmed and concatenated without a separator.
    An end tag closes the innermost open element with the same name and all its descendants; no
    other tag closes an element implicitly. Comments, scripts and styles are skipped. Null ``html``
    produces null ``tables``.

    If ``records_of`` is set, only the tables at those indices are populated, starting from their
    first cell with a column span, which avoids copying the rest of the page. A ``spans`` column is
    also added, with the column spans of all the page's cells. If ``reader`` is set, unclosed cells
    that it does not use are returned empty.

    All other columns pass through. Spark cannot push column pruning or filters through this step,
    so apply them first.
    """
    passthrough_fields = [
        field for field in pages.schema if keep_html or field.name != "html"
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def add_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scan in _scans(batches):
            batch = batch.select(passthrough_cols)
            if records_of:
                batch = batch.append_column(SPANS_FIELD.name, scan.spans())
                scan.narrow_to_records(records_of)
            if reader:
                scan.blank_unread(reader)
            for page_slice, tables in scan.tables():
                yield batch[page_slice].append_column(TABLES_FIELD.name, tables)

    added_fields = [SPANS_FIELD, TABLES_FIELD] if records_of else [TABLES_FIELD]
    return _map_pages(
        pages, add_tables, StructType([*passthrough_fields, *added_fields])
    )


def list_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``page_id`` and ``html`` into batches of ``CELL_SCHEMA`` rows."""
    for batch, scan in _scans(batches):
        yield from scan.cells(batch["page_id"])


def find_cells(pages: DataFrame) -> DataFrame:
    """Return one row per cell that :func:`find_tables` would find, with no per-page limit."""
    page_html = pages.select(F.col("page_id").cast("bigint"), "html")
    return _map_pages(page_html, list_cells, CELL_SCHEMA)

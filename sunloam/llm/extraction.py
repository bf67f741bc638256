"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

1. Parse each page once and align it with itself, collapsing repeated elements into an *outline*.
2. Align each host's most frequent outlines in sequence to build the backbone of its wrapper. Then
   align all of the host's outlines with that backbone, using as many tasks as needed. Elements
   missing from the backbone become additional optional groups.
3. Aggregate statistics for each wrapper field over all of the host's pages. These distinguish
   variable content from constant text and menus.
4. Use the statistics to select the article fields once per outline, and keep their text.

Each task handles at most one batch of a host's outlines, and results do not depend on batching.
"""

import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sunloam.functions.columns import quoted
from sunloam.llm.frames import (
    kernel_column,
    staged,
    summary,
    sanitize_text,
    with_struct_fields,
)
from sunloam.llm.html_blocks import ARTICLE_TAGS, MAX_DEPTH, Block, read_blocks
from sunloam.llm.main_region import FieldStats, select_article_fields
from sunloam.llm.urls import extract_host
from sunloam.llm.wrappers import Element, infer_wrapper, outlined

PAGES_PER_BATCH = 1000
BACKBONE_OUTLINES = 16

# A text is a template constant if it starts or ends a field on at least this many distinct pages,
# and on at least this fraction of the pages that contain the field.
MIN_DISTINCT_PAGES = 3
CONSTANT_SHARE = 0.8

_PARSED_SCHEMA = (
    "outline string, witness long, texts array<string>, field_numbers array<int>,"
    " fields array<struct<first int, last int, n_texts int, chars long, link_chars long>>"
)


def extract_main_text(
    pages_df: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    batch_pages: int = PAGES_PER_BATCH,
    backbone_outlines: int = BACKBONE_OUTLINES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of each page, dropping all other columns.

    The main text is the variable content of the page's main region: its ``article``, or else the
    container with most of the host's varying text. Consecutive articles of the same kind are
    combined. Among different kinds, the largest is used, with ties going to the first. Boilerplate,
    menus, reader comments and template constants are removed. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are separated by a blank line.
    Elements deeper than ``max_depth`` still separate text blocks, but add no structure.

    A null or empty page yields an empty string. Pages without a host are grouped as one host. If a
    host has only one page, extraction relies on that page's structure alone. Duplicate rows are
    preserved, and duplicate pages do not cause their text to be classified as template text. Pages
    are never truncated, and empty input produces empty output.
    """
    parsed_df = _parse_pages(pages_df, id_column, url_column, html_column, max_depth)
    outlines_df = _count_outlines(parsed_df)
    aligned_df = _align_outlines(
        outlines_df, _get_top_outlines(outlines_df, backbone_outlines), batch_pages
    )

    def select_fields(outlines: pa.Array, field_stats: pa.Array) -> pa.Array:
        return pa.array(
            map(_build_field_selection, outlines.to_pylist(), field_stats.to_pylist()),
            pa.list_(pa.bool_()),
        )

    layout_stats_df = _join_field_stats(
        aligned_df, _compute_field_stats(parsed_df, aligned_df)
    )
    keep_all_flags = kernel_column(
        lambda: select_fields, "array<boolean>", col("outline"), col("facts")
    )
    # Hashes of the texts to drop from each field, or null if the field is not part of the article.
    dropped_hashes = zip_with(
        "whole",
        "facts.constants",
        lambda keep_all, constants: when(keep_all, array()).when(~keep_all, constants),
    )
    selection_df = layout_stats_df.withColumn("whole", keep_all_flags).select(
        "layout", dropped_hashes.alias("dropped")
    )

    def is_main_text(text: Column, index: Column) -> Column:
        return ~array_contains(
            get("dropped", get("field_numbers", index)), xxhash64(text)
        )

    joined_df = parsed_df.join(summary(selection_df, size("dropped")), "layout")
    main_text = array_join(F.filter("texts", is_main_text), "\n\n")
    return joined_df.select("page_id", "url", main_text.alias("text"))


def infer_host_wrappers(
    pages_df: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    backbone_outlines: int = BACKBONE_OUTLINES,
) -> DataFrame:
    """Return each ``host`` with its ``n_pages`` and inferred ``wrapper`` backbone, for inspection.

    Pages without a host are grouped under the empty string. Null, empty and duplicate pages are all
    counted, and empty input produces empty output.
    """
    parsed_df = _parse_pages(pages_df, id_column, url_column, html_column, MAX_DEPTH)
    outlines_df = _count_outlines(parsed_df)
    top_outlines_df = _get_top_outlines(outlines_df, backbone_outlines)
    aligned_df = _align_outlines(outlines_df, top_outlines_df, PAGES_PER_BATCH)
    layout_stats_df = _join_field_stats(
        aligned_df, _compute_field_stats(parsed_df, aligned_df)
    ).drop("outline")

    def describe_wrapper(backbone: pa.Table) -> pa.Table:
        wrapper = Element()
        rows = backbone.sort_by("rank").to_pylist()
        for row in rows:
            for (field, _), stats in zip(
                wrapper.absorb(_page(row["outline"])), row["facts"]
            ):
                field.constant = None if stats["varying_chars"] else "constant"
        return pa.table({"site": [rows[0]["site"]], "wrapper": [str(wrapper)]})

    by_site = top_outlines_df.join(layout_stats_df, "layout").groupBy("site")
    page_counts_df = parsed_df.groupBy(
        "site", extract_host(sanitize_text("url")).alias("host")
    ).count()
    wrappers_df = page_counts_df.join(
        by_site.applyInArrow(describe_wrapper, "site long, wrapper string"), "site"
    )
    return wrappers_df.select("host", col("count").alias("n_pages"), "wrapper")


def _parse_pages(
    pages_df: DataFrame,
    id_column: str,
    url_column: str,
    html_column: str,
    max_depth: int,
) -> DataFrame:
    """Parse pages into texts and fields. ``site`` hashes the host; ``layout`` adds the outline."""
    parsed_type = to_arrow_type(StructType.fromDDL(_PARSED_SCHEMA))

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_page(page, max_depth) for page in batch.to_pylist()], parsed_type
        )

    input_df = pages_df.select(
        col(quoted(id_column)).alias("page_id"),
        col(quoted(url_column)).alias("url"),
        xxhash64(extract_host(sanitize_text(url_column))).alias("site"),
        sanitize_text(html_column).alias("html"),
    )
    parsed_df = with_struct_fields(
        input_df, kernel_column(lambda: parse_batch, _PARSED_SCHEMA, col("html"))
    ).drop("html")
    return staged(parsed_df.withColumn("layout", xxhash64("site", "outline")))


def _parse_page(page: str, max_depth: int) -> tuple:
    root = read_blocks(page, max_depth)
    wrapper = Element()
    bindings = wrapper.absorb(root)
    indices_by_field = {field: [] for field in wrapper.fields()}
    field_numbers = {field: number for number, field in enumerate(indices_by_field)}
    for index, (field, _) in enumerate(bindings):
        indices_by_field[field].append(index)
    texts = [binding.text.text for binding in bindings]
    char_counts = (
        [len(text) for text in texts],
        [binding.text.link_chars for binding in bindings],
    )
    fields = [
        (
            indices[0],
            indices[-1],
            len(indices),
            *(sum(counts[index] for index in indices) for counts in char_counts),
        )
        for indices in indices_by_field.values()
    ]
    content_hash = zlib.crc32(
        "\n".join(list(_iter_content_texts(root)) or texts).encode()
    )
    outline = json.dumps(wrapper.outline(), separators=(",", ":"))
    return (
        outline,
        content_hash,
        texts,
        [field_numbers[binding.field] for binding in bindings],
        fields,
    )


def _iter_content_texts(block: Block, in_boilerplate: bool = False) -> Iterator[str]:
    """Yield the texts that identify duplicate pages, skipping boilerplate but not articles in it."""
    for child in block.children:
        if isinstance(child, Block):
            is_article = child.tag in ARTICLE_TAGS
            yield from _iter_content_texts(
                child, (in_boilerplate or bool(child.sign)) and not is_article
            )
        elif not in_boilerplate:
            yield child.text


def _page(outline: str) -> Block:
    return outlined(json.loads(outline))


def _count_outlines(parsed_df: DataFrame) -> DataFrame:
    return staged(
        parsed_df.groupBy("site", "layout", "outline").agg(count("*").alias("pages"))
    )


def _get_top_outlines(outlines_df: DataFrame, limit: int) -> DataFrame:
    """Return each host's most frequent outlines. Tasks emit only a local top N, avoiding skew."""
    rank = row_number().over(
        Window.partitionBy("site").orderBy(desc("pages"), "layout")
    )
    return outlines_df.withColumn("rank", rank).where(col("rank") <= limit)


def _align_outlines(
    outlines_df: DataFrame, top_outlines_df: DataFrame, batch_pages: int
) -> DataFrame:
    """Return each ``layout`` and ``outline`` with ``terms``, the ids of its host wrapper fields."""
    batch_counts_df = outlines_df.groupBy("site").agg(
        ceil(count("*") / batch_pages).alias("batches")
    )
    large_sites_df = summary(batch_counts_df.where("batches > 1"))
    num_batches = coalesce("batches", lit(1))
    salted_df = outlines_df.join(large_sites_df, "site", "left").withColumn(
        "batch", pmod("layout", num_batches)
    )
    replicated_df = top_outlines_df.join(large_sites_df, "site", "left").select(
        col("site").alias("own_site"),
        explode(sequence(lit(0), num_batches - 1)).alias("copy"),
        col("outline").alias("common"),
        "rank",
    )

    def align_batch(batch: pa.Table, backbone: pa.Table) -> pa.Table:
        wrapper = infer_wrapper(
            map(_page, backbone.sort_by("rank")["common"].to_pylist())
        )
        field_names = [
            list(wrapper.names(_page(outline)))
            for outline in batch["outline"].to_pylist()
        ]
        layouts = batch.select(["site", "layout", "outline"])
        return layouts.append_column(
            "names", pa.array(field_names, pa.list_(pa.string()))
        )

    cogrouped = salted_df.groupBy("site", "batch").cogroup(
        replicated_df.groupBy("own_site", "copy")
    )
    schema = "site long, layout long, outline string, names array<string>"
    field_names_df = cogrouped.applyInArrow(align_batch, schema)
    terms = transform("names", lambda name: xxhash64("site", name))
    return staged(field_names_df.select("layout", "outline", terms.alias("terms")))


def _compute_field_stats(parsed_df: DataFrame, aligned_df: DataFrame) -> DataFrame:
    """Aggregate each ``term``'s ``FieldStats`` and the hashes of its ``constants`` over all pages."""
    terms_df = summary(aligned_df.select("layout", "terms"), size("terms"))
    page_fields_df = (
        parsed_df.withColumn(
            "texts", expr("transform(texts, one -> (xxhash64(one), length(one)))")
        )
        .join(terms_df, "layout")
        .select(
            "witness",
            "texts",
            inline(arrays_zip("terms", "fields")).alias("term", "own"),
        )
    )
    totals_df = page_fields_df.groupBy("term").agg(
        count("*").alias("pages"),
        *(
            F.sum(f"own.{name}").alias(name)
            for name in ("n_texts", "chars", "link_chars")
        ),
    )
    boundary_texts = array_distinct(
        array(get("texts", "own.first"), get("texts", "own.last"))
    )
    use_count = col("uses")
    frequency_window = Window.partitionBy("term").orderBy(desc("uses"), "text")
    recurring_df = (
        page_fields_df.select(
            "term", "witness", inline(boundary_texts).alias("text", "length")
        )
        .groupBy("term", "text", "length")
        .agg(count("*").alias("uses"), count_distinct("witness").alias("witnesses"))
        .where(col("witnesses") >= MIN_DISTINCT_PAGES)
        # Only a field's first and last texts are counted, so at most two can reach the threshold.
        .withColumn("rank", row_number().over(frequency_window))
        .where("rank <= 2")
        .groupBy("term")
        .agg(collect_list(struct("text", "length", use_count)).alias("recurring"))
    )
    constants = F.filter(
        coalesce("recurring", array()),
        lambda x: x.uses >= CONSTANT_SHARE * col("pages"),
    )
    constant_chars = aggregate(
        constants, lit(0.0), lambda acc, x: acc + x.length * x.uses
    )
    return totals_df.join(recurring_df, "term", "left").select(
        "term",
        struct(
            ((col("chars") - constant_chars) / col("pages")).alias("varying_chars"),
            (constant_chars / col("pages")).alias("constant_chars"),
            (col("link_chars") / col("chars")).alias("link_share"),
            (col("n_texts") / col("pages")).alias("texts_per_page"),
            constants["text"].alias("constants"),
        ).alias("facts"),
    )


def _join_field_stats(aligned_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each ``layout`` and ``outline`` with its field statistics (``facts``) in field order."""
    ordered_stats = sort_array(collect_list(struct("number", "facts")))["facts"]
    layout_stats_df = (
        aligned_df.select("layout", posexplode("terms").alias("number", "term"))
        .join(summary(facts), "term")
        .groupBy("layout")
        .agg(ordered_stats.alias("facts"))
    )
    joined_df = aligned_df.join(layout_stats_df, "layout", "left")
    return joined_df.select(
        "layout", "outline", coalesce("facts", array()).alias("facts")
    )


def _build_field_selection(outline: str, facts: list[dict]) -> list[bool | None]:
    selection = select_article_fields(
        _page(outline),
        [FieldStats(*map(stats.get, FieldStats._fields)) for stats in facts],
    )
    return [selection.get(number) for number in range(len(facts))]

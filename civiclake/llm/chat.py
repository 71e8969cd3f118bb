"""Apply a chat template to multimodal conversations for training. Uses only Spark expressions.

A turn is rendered as `<|im_start|>role\\ncontent<|im_end|>\\n`. Text parts are copied into the content and every other
part becomes a placeholder such as `<|image|>`. All special tokens begin with `<|`, so any `<` that could start one is
escaped with a trailing backslash. This prevents special-token injection and is reversible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_sum,
    when,
)
from pyspark.sql.types import StructType

from civiclake.operators.joins import null_safe_join
from civiclake.scratch import spill

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_LINE_FEED_IN_ROLE = "<|line_feed|>"

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and computes how many tokens a model's encoders expand its placeholder to.

    To support another media type, add its name to `media` and define a matching `visit_<name>` method.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    media: tuple[str, ...] = ("image", "audio", "document")

    def visit(self, part: Column) -> Column:
        """Return a struct with the part's `rendered` text and, for attachments, its `type`, `uri` and `n_tokens`."""
        part_type = coalesce(part["type"], lit("text"))
        case_expr = when(part_type == "text", self.visit_text(part))
        for media_type in self.media:
            case_expr = case_expr.when(
                part_type == media_type, getattr(self, f"visit_{media_type}")(part)
            )
        return case_expr.otherwise(self.placeholder(part, "attachment", lit(1)))

    def visit_text(self, part: Column) -> Column:
        return _rendered_part_struct(
            escape(part["text"]), lit(None), lit(None), lit(None)
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            ceil(greatest(part[dim], lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder(part, "image", patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        frames = (part["seconds"] * self.audio_tokens_per_second).try_cast(
            "decimal(18, 6)"
        )
        return self.placeholder(part, "audio", ceil(frames))

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            part, "document", part["pages"].cast("bigint") * self.tokens_per_page
        )

    def placeholder(self, part: Column, name: str, n_tokens: Column) -> Column:
        return _rendered_part_struct(
            lit(f"<|{name}|>"), part["type"], part["uri"], greatest(n_tokens, lit(1))
        )


def _rendered_part_struct(
    rendered: Column, part_type: Column, uri: Column, n_tokens: Column
) -> Column:
    return struct(
        rendered.alias("rendered"),
        part_type.cast("string").alias("type"),
        uri.cast("string").alias("uri"),
        n_tokens.cast("bigint").alias("n_tokens"),
    )


def escape(text: Column) -> Column:
    """Escape special tokens, and a trailing `<` that the next part could complete. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def text_parts(text: Column) -> Column:
    """Build the `parts` array for a text-only turn."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_page: int = 256,
) -> DataFrame:
    """Format rows of (`conv_id`, `turn`, `role`, `parts`), where `parts` is an array of `PART_TYPE`.

    Returns one row per `conv_id` and `page`. A page is a range of `turns_per_page` turn numbers, which bounds task
    memory for very long conversations; most have one page. Each row has `n_turns`, the `formatted` text, `loss_spans`
    over the text parts of `trained_roles`, `attachments` (type, uri, n_tokens and placeholder start offset, in order)
    and `n_attachment_tokens`. Offsets are zero-based code point positions within the page, with exclusive ends.

    Null texts, roles, parts and part arrays are treated as empty, and a null type defaults to text. Missing part
    fields are null. Unknown types render as `<|attachment|>`; these and media without a size count as one token.
    Turns with a null number sort last, on a null page, and rows with a null `conv_id` form one conversation. Duplicate
    rows are kept as separate turns; ties on turn number are broken by role, then content. Texts are never truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    selected_df = turns_df.select("conv_id", "turn", "role", "parts")
    typed_df = selected_df.to(
        StructType(
            [
                *selected_df.schema[:2],
                *StructType.fromDDL(f"role string, parts array<{PART_TYPE}>"),
            ]
        )
    )
    rendered_df = _render_turns(typed_df, visitor, trained_roles).withColumn(
        "page", floor(col("turn") / turns_per_page)
    )

    page_window = Window.partitionBy("conv_id", "page").orderBy(
        asc_nulls_last("turn"), "role", "content", "placed"
    )
    turn_length = length("header") + length("content") + len(TURN_END)
    turn_offset = (
        F.sum(turn_length).over(page_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_length
    )
    pages_df = (
        rendered_df.withColumn("offset", turn_offset)
        .withColumn("formatted", concat("header", "content", lit(TURN_END)))
        .groupBy("conv_id", "page")
        .agg(
            sort_array(collect_list(struct("offset", "formatted", "placed"))).alias(
                "turns"
            )
        )
    )

    def collect_parts_sql(condition: str, fields: str) -> str:
        return f"flatten(transform(turns, t -> transform(filter(t.placed, p -> {condition}), p -> struct({fields}))))"

    return pages_df.selectExpr(
        "conv_id",
        "page",
        "size(turns) AS n_turns",
        "array_join(turns.formatted, '') AS formatted",
        collect_parts_sql(
            "p.trained", "t.offset + p.start AS start, t.offset + p.end AS end"
        )
        + " AS loss_spans",
        collect_parts_sql(
            "p.type IS NOT NULL",
            "p.type, p.uri, p.n_tokens, t.offset + p.start AS start",
        )
        + " AS attachments",
    ).withColumn(
        "n_attachment_tokens",
        expr("aggregate(attachments.n_tokens, 0L, (sum, n) -> try_add(sum, n))"),
    )


def _render_turns(
    turns_df: DataFrame, visitor: PartVisitor, trained_roles: Sequence[str]
) -> DataFrame:
    """Render each turn's `header` and `content`, and record each part's offsets within the turn in `placed`."""
    role = coalesce("role", lit(""))
    header = concat(
        lit(TURN_START),
        replace(escape(role), lit("\n"), lit(_LINE_FEED_IN_ROLE)),
        lit("\n"),
    )
    rendered_df = turns_df.withColumns(
        {
            "role": role,
            "header": header,
            "parts": transform(coalesce("parts", array()), visitor.visit),
        }
    )
    part_offsets = aggregate(
        "parts.rendered",
        array(length("header")),
        lambda acc, rendered: array_append(acc, element_at(acc, -1) + length(rendered)),
    )

    def annotate_part(part: Column, index: Column) -> Column:
        is_trained = (
            col("role").isin(*trained_roles)
            & part["type"].isNull()
            & (part["rendered"] != "")
        )
        return (
            part.dropFields("rendered")
            .withField("start", get("edges", index))
            .withField("end", get("edges", index + 1))
            .withField("trained", is_trained)
        )

    return rendered_df.withColumn("edges", part_offsets).select(
        "conv_id",
        "turn",
        "role",
        "header",
        array_join("parts.rendered", "").alias("content"),
        transform("parts", annotate_part).alias("placed"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of (`role`, `text`) structs. Placeholders remain in the text."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = replace(
            substr(header, lit(len(TURN_START) + 1)), lit(_LINE_FEED_IN_ROLE), lit("\n")
        )
        return struct(
            unescape(role).alias("role"),
            unescape(substr(turn, length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the original, unescaped text of each span."""
    return transform(
        spans,
        lambda span: unescape(substr(formatted, span.start + 1, span.end - span.start)),
    )


def checksum_conversations(pages_df: DataFrame) -> DataFrame:
    """Parse formatted pages and compute per-conversation checksums for auditing against the source data.

    `turns_sha256` covers the role, line feed, text and line feed of every turn; `loss_sha256` and `loss_chars` cover
    the text selected by the loss mask. Single-page conversations are hashed map-side, which avoids reshuffling their
    text. SHA-256 digests cannot be merged, so the pages of a multi-page conversation are concatenated in one row.

    Pages with a null `conv_id` form one conversation, and a null `page` sorts last. Duplicate pages are all counted,
    other columns are ignored, and empty input produces empty output.
    """
    multi_page_df, _ = spill(
        pages_df.groupBy("conv_id")
        .agg(count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    formatted = col("formatted")
    newline = lit("\n")
    parsed_df = pages_df.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "page",
        size("turns").alias("n_turns"),
        array_join(
            transform(
                "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
            ),
            "",
        ).alias("said"),
        array_join(extract_span_texts(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
        length(formatted).alias("formatted_chars"),
        "n_attachment_tokens",
    )
    is_single_page = isnull("n_pages")
    sorted_pages = sort_array(
        collect_list(
            when(~is_single_page, struct(isnull("page"), "page", "said", "trained"))
        )
    )

    def digest(column: str) -> Column:
        return coalesce(
            F.max(when(is_single_page, sha2(column, 256))),
            sha2(array_join(sorted_pages[column], ""), 256),
        )

    return (
        null_safe_join(parsed_df, multi_page_df, ["conv_id"], "left")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            digest("said").alias("turns_sha256"),
            F.sum(length("trained")).alias("loss_chars"),
            digest("trained").alias("loss_sha256"),
            F.sum("formatted_chars").alias("formatted_chars"),
            try_sum("n_attachment_tokens").alias("n_attachment_tokens"),
        )
    )

"""Apply a chat template to conversations and compute the loss mask for training.

The template is treated as a black box. It is rendered on successive prefixes of a conversation, and the text that each
call appends is that turn's span. Two more calls with placeholders locate the turn's text within the span. This avoids
substring search, so text that resembles template markup cannot cause a false match. If an output does not start with
the previous output, the template rewrites history.
"""

from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.batches import map_rows
from tabulark.llm.chat_template import (
    Template,
    Turn,
    parse_chatml,
    render_chatml,
    unescape,
)
from tabulark.llm.conversations import (
    SegmentSize,
    segment_conversations,
    aggregate_by_conversation,
)

# At this length a prefix is truncated to its last turn to keep the runtime linear. The result is always verified.
MAX_PREFIX_TURNS = 16
PLACEHOLDERS = ("a", "b")

_FORMATTED_SCHEMA = (
    "text string, spans array<struct<role string, start int, stop int, text_start int, text_stop int>>, "
    "loss_mask array<struct<start int, stop int>>, rewrites_history boolean"
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


class Span(NamedTuple):
    """Code point offsets of a turn and its text in the rendered output. Offsets that cannot be determined are None."""

    role: str
    start: int | None
    stop: int | None
    text_start: int | None
    text_stop: int | None


def format_chats(
    rows: DataFrame,
    template: Template = render_chatml,
    loss_roles: Collection[str] = ("assistant",),
    size: SegmentSize = SegmentSize(),
) -> DataFrame:
    """Return each conversation's formatted `text`, its turn `spans` and a `loss_mask` covering `loss_roles`.

    `rewrites_history` is true if the template changes its output for earlier turns. In that case, turn boundaries are
    null and only the turn texts are located in the final output. A text has no span and is excluded from the mask if
    the template omits it, repeats it or varies the markup based on it.

    The result has one row per `conv_id` and `segment`, with offsets relative to that row's text. Empty input produces
    no rows. Only conversations exceeding `size` have multiple segments; for those, the template must be append-only and
    look back at most one turn, or the job fails. See the `conversations` module for the handling of nulls, ties,
    duplicate rows, long texts and extra columns.
    """
    return segment_conversations(rows, size).apply(
        partial(_format_segment, template, frozenset(loss_roles)), _FORMATTED_SCHEMA
    )


def summarize_round_trip(formatted_df: DataFrame) -> DataFrame:
    """Parse ChatML output back into turns and summarize each conversation, to verify that formatting is lossless.

    `turns_sha256` hashes the role and text lines of all `n_turns` turns. `loss_chars` and `loss_sha256` are the length
    and hash of the unescaped text selected by the loss mask. `formatted_chars` is the length of the full output.
    """
    keys = ["conv_id", "segment"]
    schema = ", ".join(
        [
            formatted_df.select(keys).schema.toDDL(),
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
        ]
    )

    def parse_rows(segments: Iterator[dict]) -> Iterator[dict]:
        for segment in segments:
            text, turns = segment["text"], parse_chatml(segment["text"])
            loss_text = "".join(
                unescape(text[span["start"] : span["stop"]])
                for span in segment["loss_mask"]
            )
            texts = {
                "lines": "".join(f"{role}\n{content}\n" for role, content in turns),
                "loss": loss_text,
            }
            yield {k: segment[k] for k in keys} | dict(
                zip(_COUNT_COLUMNS, map(len, (turns, loss_text, text)))
            ) | texts

    def parse_segments(is_whole: bool) -> DataFrame:
        df = formatted_df.where(F.col("is_whole") == is_whole).select(
            *keys, "text", "loss_mask"
        )
        return map_rows(
            df, parse_rows, f"{schema}, lines string, loss string"
        ).withColumn("is_whole", F.lit(is_whole))

    hash_columns = {"turns_sha256": F.col("lines"), "loss_sha256": F.col("loss")}
    report = aggregate_by_conversation(
        parse_segments(True).union(parse_segments(False)), _COUNT_COLUMNS, hash_columns
    )
    return report.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def spans_by_prefixes(
    template: Template,
    turns: Sequence[Turn],
    output: str,
    max_prefix_turns: int,
    context: Sequence[Turn] = (),
) -> list[Span] | None:
    """Compute turn spans from successive prefixes after `context`. Return None if they do not reproduce `output`."""
    history, spans, offset = list(context), [], 0
    previous = template(history) if history else ""
    for role, text in turns:
        if len(history) >= max_prefix_turns:
            history = history[-1:]
            previous = template(history)
        current = template([*history, (role, text)])
        if not current.startswith(previous) or not output.startswith(
            appended := current[len(previous) :], offset
        ):
            return None
        probes = (
            template([*history, (role, placeholder)])[len(previous) :]
            for placeholder in PLACEHOLDERS
        )
        spans.append(
            Span(
                role,
                offset,
                offset + len(appended),
                *_text_span(appended, *probes, offset),
            )
        )
        history.append((role, text))
        previous, offset = current, offset + len(appended)
    return spans if offset == len(output) else None


def spans_in_final_output(
    template: Template, turns: Sequence[Turn], output: str
) -> list[Span]:
    """Compute text-only spans for a history-rewriting template by substituting each text in the full conversation."""
    spans = []
    for i, (role, _) in enumerate(turns):
        probes = (
            template([*turns[:i], (role, placeholder), *turns[i + 1 :]])
            for placeholder in PLACEHOLDERS
        )
        spans.append(Span(role, None, None, *_text_span(output, *probes, 0)))
    return spans


def _format_segment(
    template: Template, loss_roles: frozenset[str], segment: dict
) -> dict:
    turns = [(turn["role"], turn["text"]) for turn in segment["turns"]]
    if "previous" in segment:
        context = [
            (turn["role"], turn["text"]) for turn in [segment["previous"]] if turn
        ]
        text = template([*context, *turns])[len(template(context)) if context else 0 :]
        if not (spans := spans_by_prefixes(template, turns, text, 2, context)):
            reason = "the template looks further back than one turn or rewrites history"
            raise ValueError(
                f"{reason}, so conversation {segment['conv_id']} needs a larger segment size"
            )
    else:
        text = template(turns)
        spans = spans_by_prefixes(template, turns, text, MAX_PREFIX_TURNS)
        if not spans and len(turns) > MAX_PREFIX_TURNS:
            spans = spans_by_prefixes(template, turns, text, len(turns))
    resolved_spans = spans or spans_in_final_output(template, turns, text)
    loss_mask = [
        span[-2:]
        for span in resolved_spans
        if span.role in loss_roles and span.text_start is not None
    ]
    return {
        "text": text,
        "spans": resolved_spans,
        "loss_mask": loss_mask,
        "rewrites_history": not spans,
    }


def _text_span(
    output: str, probe_a: str, probe_b: str, offset: int
) -> tuple[int, int] | tuple[None, None]:
    """Locate a turn's text in `output` by comparing two renderings that differ only in their placeholder."""
    start = bisect_left(
        range(len(probe_a)),
        True,
        key=lambda i: not probe_b.startswith(probe_a[: i + 1]),
    )
    prefix = probe_a[:start]
    suffix = probe_a[start + 1 :]
    markup_matches = output.startswith(prefix) and output.endswith(suffix, start)
    if probe_a == probe_b or suffix != probe_b[start + 1 :] or not markup_matches:
        return None, None
    return offset + start, offset + len(output) - len(suffix)

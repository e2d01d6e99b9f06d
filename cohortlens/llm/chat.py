"""Turn dialogues of any number of speakers into one training example per speaker."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.frames import join_lookup
from cohortlens.storage import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """A message reads ``<opening><role>[<naming><speaker>]``, LF, ``<text><closing>``, LF."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """The text with a space inside each marker, so that no speaker can forge a message."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def head(self, message: Column) -> Column:
        name = F.coalesce(F.concat(F.lit(self.naming), message["name"]), F.lit(""))
        return F.concat(F.lit(self.opening), message["role"], name, F.lit("\n"))

    def body(self, message: Column) -> Column:
        return F.concat(message["content"], F.lit(self.closing))

    def render(self, messages: Column) -> Column:
        return F.concat_ws(
            "",
            F.transform(
                messages, lambda m: F.concat(self.head(m), self.body(m), F.lit("\n"))
            ),
        )

    def loss_spans(self, messages: Column, mask: Column) -> Column:
        """Where the texts that the mask selects, and their closing markers, lie in the rendered dialogue."""

        def advance(done: Column, entry: Column) -> Column:
            message = entry["message"]
            start = done["length"] + F.length(self.head(message))
            end = start + F.length(self.body(message))
            extended = F.array_append(
                done["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(entry["trained"], extended).otherwise(done["spans"])
            return F.struct((end + 1).alias("length"), spans.alias("spans"))

        no_spans = F.array().cast("array<struct<start: bigint, end: bigint>>")
        nothing = F.struct(
            F.lit(0).cast("long").alias("length"), no_spans.alias("spans")
        )
        entries = F.zip_with(
            messages,
            mask,
            lambda m, trained: F.struct(m.alias("message"), trained.alias("trained")),
        )
        return F.aggregate(entries, nothing, advance)["spans"]


def _with_chunk_index(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``stretch``: how many times ``max_turns`` numbers its dialogue has used before its range.

    Only counts per range of numbers are added up, and only the ranges of long dialogues are joined back.
    """
    ranged = turns.withColumn(
        "range", F.struct("conv_id", F.floor(F.greatest("turn", F.lit(0)) / max_turns))
    )
    used = ranged.groupBy("range").agg(F.count_distinct("turn").alias("used"))
    before = F.sum("used").over(
        Window.partitionBy("range.conv_id").orderBy("range")
    ) - F.col("used")
    later = materialize(
        used.select("range", F.floor(before / max_turns).alias("stretch")).filter(
            "stretch > 0"
        )
    )
    return ranged.join(later, "range", "left").fillna(0, "stretch").drop("range")


def _collect_dialogue_parts(stretched: DataFrame, max_turns: int) -> DataFrame:
    """One row per part of a dialogue, with at most ``max_turns`` turns in order. Texts are shuffled once."""
    stretch = ["conv_id", "stretch"]
    order = Window.partitionBy(*stretch).orderBy(
        F.col("turn").asc_nulls_last(), "speaker", "content"
    )
    turn = F.struct("turn", "speaker", "content")
    return (
        stretched.withColumn("repeated", F.lag(turn).over(order).eqNullSafe(turn))
        .filter("NOT repeated")
        .withColumn("position", F.row_number().over(order) - 1)
        .groupBy(*stretch, F.floor(F.col("position") / max_turns).alias("overflow"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "speaker", "content"))
            ).alias("turns")
        )
        .select("conv_id", F.struct("stretch", "overflow").alias("part"), "turns")
    )


def _first_consecutive_turns(turns: Column, speaker: str) -> Column:
    """A speaker's first turns that no one else interrupts. Null if the speaker has none."""
    own = F.filter(turns, lambda turn: turn["speaker"] == speaker)

    def extend(run: Column, turn: Column) -> Column:
        follows = turn["position"] == F.element_at(run, -1)["position"] + 1
        return F.when(follows, F.array_append(run, turn)).otherwise(run)

    return F.when(F.size(own) > 0, F.aggregate(own, F.array(F.get(own, 0)), extend))


def _build_prompt_lookup(
    stretched: DataFrame, max_turns: int, system_speaker: str
) -> DataFrame:
    """The earlier turns that each later part repeats, as a stored lookup by dialogue and part.

    Only long dialogues are gathered for this, and each part passes on only the turns that may be repeated.
    """
    keyed = stretched.withColumn("dialogue", F.struct("conv_id"))
    long = materialize(
        keyed.groupBy("dialogue").count().filter(F.col("count") > max_turns)
    )
    ends = _collect_dialogue_parts(
        keyed.join(long, "dialogue", "left_semi"), max_turns
    ).select(
        "conv_id",
        "part",
        _first_consecutive_turns(F.col("turns"), system_speaker).alias("system"),
        F.slice("turns", -1, 1).alias("last"),
    )
    order = Window.partitionBy("conv_id").orderBy("part")
    system = F.first("system", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    prompt = F.array_union(F.coalesce(system, F.array()), F.lag("last").over(order))
    return materialize(
        ends.select(
            F.struct("conv_id", "part").alias("key"), prompt.alias("prompt")
        ).dropna()
    )


def _build_parts_with_prompts(
    turns: DataFrame, max_turns: int, system_speaker: str
) -> DataFrame:
    """Each part with its own ``turns`` and the ``prompt`` before them, which is empty for a dialogue's first."""
    stretched = _with_chunk_index(turns, max_turns)
    prompts = _build_prompt_lookup(stretched, max_turns, system_speaker)
    parts, prompt = join_lookup(
        _collect_dialogue_parts(stretched, max_turns),
        F.struct("conv_id", "part"),
        prompts,
    )
    return parts.withColumn("prompt", F.coalesce(prompt, F.array())).drop(prompt)


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
) -> DataFrame:
    """Render each dialogue once per participant: that speaker as the assistant, the others as named users.

    Returns ``conv_id``, ``part``, ``perspective`` (the speaker), ``messages`` (role, name, content),
    ``loss_mask`` (per message, whether it is trained on), the rendered ``text``, and ``loss_spans``, the
    mask as half-open ranges of code points in that text. System messages keep their role and are never
    trained on. Other input columns are ignored. Only built-in functions are used.

    A dialogue of up to ``max_turns`` turns stays whole, whatever the gaps between its turn numbers. A longer
    one is neither gathered whole nor cut short: it is divided into stretches of about that many turns, which
    spread over the cluster, and an overfull stretch continues in further parts. ``part`` sorts in dialogue
    order, and is rendered for everyone who speaks in it. Before its own turns, each later part repeats the
    dialogue's system message (the first unbroken run of them, if that came earlier) and the preceding turn.
    These repeats are masked out of the loss, so every turn is trained on once.

    Turns with equal numbers are ordered by speaker and text, and a repeated row counts once. Turns
    without a number end the first stretch. A null text is empty. A null or blank speaker appears as the
    user ``unknown`` and gets no perspective; a part without any participant is rendered once, with a
    null perspective and nothing to train on. Rows with a null conversation form one dialogue.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    one_line_name = F.trim(
        F.regexp_replace(F.col(speaker_col).cast("string"), r"\s+", " ")
    )
    tidy = turns.select(
        F.col(conversation_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.nullif(template.defused(one_line_name), F.lit("")).alias("speaker"),
        template.defused(F.coalesce(text_col, F.lit(""))).alias("content"),
    )
    participants = F.filter(
        F.array_distinct("turns.speaker"), lambda speaker: speaker != system_speaker
    )

    def as_message(turn: Column) -> Column:
        speaker = turn["speaker"]
        role = F.when(speaker == F.col("perspective"), "assistant").when(
            speaker == system_speaker, "system"
        )
        name = F.when(role.isNull(), F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)))
        return F.struct(
            role.otherwise("user").alias("role"),
            name.alias("name"),
            turn["content"].alias("content"),
        )

    def is_trained(message: Column, index: Column) -> Column:
        return (message["role"] == "assistant") & (index >= F.size("prompt"))

    messages = F.col("messages")
    return (
        _build_parts_with_prompts(tidy, max_turns, system_speaker)
        .withColumn("perspective", F.explode_outer(participants))
        .withColumn("messages", F.transform(F.concat("prompt", "turns"), as_message))
        .select(
            "conv_id",
            "part",
            "perspective",
            messages,
            F.transform(messages, is_trained).alias("loss_mask"),
        )
        .select(
            "*",
            template.render(messages).alias("text"),
            template.loss_spans(messages, F.col("loss_mask")).alias("loss_spans"),
        )
    )

"""Training samples from dialogues, one for each speaker's point of view.

For every participant the dialogue is rendered with that speaker as the
assistant and the others as named users. The mask says which characters the
assistant wrote; only those are to be learned. A sample is the whole dialogue,
however long, unless a number of turns is given. Then long dialogues make several
samples, each of which begins with earlier turns that are shown but not learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_columns

#: Marks the start and the end of a message. Where a text has the first two characters, a bar is added.
START, END = "<|start|>", "<|end|>"


def escaped(text: str) -> str:
    """Text in which no marker can occur; ``replace("<||", "<|")`` restores it."""
    return text.replace("<|", "<||")


def render(turns: list[dict], speaker: str, n_earlier: int = 0) -> tuple[str, list[dict]]:
    """The sample's text, and begin and end of each stretch that the speaker wrote, its end marker included.

    The first ``n_earlier`` turns are context and have no such stretch.
    """
    text, mask, length = [], [], 0
    for place, turn in enumerate(turns):
        role, body = turn["role"], escaped(turn["text"] or "")
        who = "assistant" if role == speaker else "system" if role == "system" else f"user name={escaped(role or 'unknown')}"
        head, said = f"{START}{who}\n", f"{body}{END}"
        if role == speaker and place >= n_earlier:
            mask.append({"begin": length + len(head), "end": length + len(head) + len(said)})
        text.append(f"{head}{said}\n")
        length += len(text[-1])
    return "".join(text), mask


def earlier_turns(samples: DataFrame, sample_turns: int) -> DataFrame:
    """(conv, later, earlier): what each part but the first of a dialogue has before its own turns.

    That is the parts before it, back to the one that completes ``sample_turns``
    turns, and the system messages of all parts before.
    """
    parts = (samples.groupBy(F.col("conv_id").alias("conv"))
             .agg(F.array_sort(F.collect_list(F.struct("part", F.size("turns").alias("n")))).alias("parts"))
             .where(F.size("parts") > 1))
    # A part has a turn at least, so no more than ``sample_turns`` parts are needed.
    recent = parts.select("conv", F.posexplode("parts").alias("place", "own"), "parts").where("place > 0").select(
        "conv", F.col("own.part").alias("later"), F.explode(F.expr(f"""
            aggregate(reverse(slice(parts, greatest(place - {sample_turns} + 1, 1), least(place, {sample_turns}))),
                named_struct('n', 0, 'taken', cast(array() as array<bigint>)),
                (a, p) -> if(a.n < {sample_turns}, named_struct('n', a.n + p.n, 'taken', array_append(a.taken, p.part)), a),
                a -> a.taken)""")).alias("before"))
    same = F.col("conv_id").eqNullSafe(F.col("conv"))
    shown = samples.join(recent, same & (F.col("part") == F.col("before"))).select("conv", "later", "turns")
    system = samples.select("conv_id", "part", F.filter("turns", lambda turn: turn["role"] == "system").alias("turns"))
    told = system.where(F.size("turns") > 0).join(parts, same).select(
        "conv", F.explode(F.expr("transform(filter(parts, p -> p.part > part), p -> p.part)")).alias("later"), "turns")
    return shown.unionByName(told).groupBy("conv", "later").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("turns")))).alias("earlier"))


def rotate_perspectives(turns: DataFrame, sample_turns: int | None = None) -> DataFrame:
    """conv_id, part, speaker, n_turns, text and mask for each participant of each dialogue.

    ``turns`` has conv_id, turn, role and text. Messages of the role ``system``
    are shown to everyone and are nobody's point of view; a message without a
    role is by an unknown user. Exactly repeated rows count once, ties in
    ``turn`` are ordered by role and text, and a missing turn comes first. A null
    text is an empty message.

    Each sample has all turns of its dialogue, and ``part`` is 0. For models that
    cannot read so much, ``sample_turns`` cuts dialogues into parts, which are
    ranges of so many turn numbers. Before its own turns a part then shows the
    system messages so far and at least ``sample_turns`` earlier turns, if there
    are so many. These count in ``n_turns`` but are not in the mask, so every turn
    is learned once. A speaker has a sample in each part with a message of theirs.
    """
    part = F.floor(F.coalesce(F.col("turn").cast("long"), F.lit(0)) / sample_turns) if sample_turns else F.lit(0).cast("long")
    samples = (turns.select(F.col("conv_id").cast("long"), part.alias("part"),
                            F.struct(F.col("turn").cast("long"), "role", "text").alias("said"))
               .groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("said")).alias("turns")))
    speakers = F.array_distinct(F.filter("turns.role", lambda role: role.isNotNull() & (role != "system")))
    if sample_turns:
        before = earlier_turns(samples, sample_turns)
        whole = samples.join(before, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("later")), "left")
    else:
        whole = samples.withColumn("earlier", F.slice("turns", 1, 0))

    def start():
        def compute(batch):
            out = {name: [] for name in ("conv_id", "part", "speaker", "n_turns", "text", "mask")}
            for conversation, number, earlier, turns, speakers in zip(
                    *(batch[n] for n in ("conv_id", "part", "earlier", "turns", "speakers"))):
                shown = [*(earlier or []), *turns]
                for speaker in speakers:
                    text, mask = render(shown, speaker, len(shown) - len(turns))
                    for name, value in zip(out, (conversation, number, speaker, len(shown), text, mask)):
                        out[name].append(value)
            return out
        return compute

    return map_columns(whole.select("conv_id", "part", "earlier", "turns", speakers.alias("speakers")), start,
                       "conv_id long, part long, speaker string, n_turns int, text string, "
                       "mask array<struct<begin: long, end: long>>")

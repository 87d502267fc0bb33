"""Turns chat records of different layouts into one training format.

Records are JSON texts.  The paths of a record's nested fields are hashed, and the hash
selects the mapping that reads its turns; ``LAYOUTS`` declares the paths and the mapping of
each known layout.  The turns are then written with a template, with a mask over the texts
that a model should learn to produce.  Everything is DataFrame expressions.

A turn is written as ``<|role|>``, a line break, the text, ``</s>`` and a line break.
Control strings inside a text get a backslash after their first character, and those that
already have backslashes there get one more, so that the text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


#: Texts of any length that a Spark string can hold are read.
READ_OPTIONS = {"maxStringLen": str((1 << 31) - 1)}


@dataclass(frozen=True)
class Layout:
    """The known paths of a record (sorted within an object, nested ones after their
    parent), the schema that reads it, and SQL that makes turns from the parsed record ``v``."""

    paths: str
    schema: str
    turns: str


def _listed(path: str, role: str, text: str, also: str | None = None) -> Layout:
    """A list of turns, and perhaps another field; a ``system`` text becomes the first turn."""
    paths = sorted([path, f"{path}.{role}", f"{path}.{text}", *([also] if also else [])])
    schema, turns = f"`{path}` array<struct<`{role}`: string, `{text}`: string>>", f"transform(v.`{path}`, x -> named_struct('role', x.`{role}`, 'text', x.`{text}`))"
    if also == "system":
        schema, turns = f"{schema}, system string", f"concat(array(named_struct('role', 'system', 'text', v.system)), {turns})"
    return Layout(" ".join(paths), schema, turns)


def _pair(user: str, assistant: str, *others: str, system: str | None = None) -> tuple[str, str]:
    turn = lambda role, text: f"named_struct('role', '{role}', 'text', {text})"
    turns = [turn("system", f"v.{system}")] if system else []
    names = [*others, assistant, *([system] if system else [])]
    return ", ".join(f"{name} string" for name in names), f"array({', '.join([*turns, turn('user', user), turn('assistant', f'v.{assistant}')])})"


_WITH_INPUT = "concat_ws('\\n\\n', v.instruction, nullif(v.input, ''))"

LAYOUTS = [
    _listed("messages", "role", "content"),
    _listed("messages", "role", "content", also="system"),
    _listed("messages", "role", "content", also="prompt"),  # the prompt is the first message again
    _listed("conversations", "from", "value"),
    _listed("conversations", "from", "value", also="system"),
    Layout("prompt response", *_pair("v.prompt", "response", "prompt")),
    Layout("completion prompt", *_pair("v.prompt", "completion", "prompt")),
    Layout("prompt response system", *_pair("v.prompt", "response", "prompt", system="system")),
    Layout("instruction output", *_pair("v.instruction", "output", "instruction")),
    Layout("input instruction output", *_pair(_WITH_INPUT, "output", "instruction", "input")),
]
#: Names that other tools use for the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: From this many characters on, a record may be too large for the parser that lists its fields.
LARGE_RECORD = 16_000_000
#: A field name with its colon, or the quotes of any other JSON string.
_NAME_OR_TEXT = r'(?s)("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")'
#: In the schema of a record: a field name, or a bracket around nested fields.
_NAME_OR_BRACKET = r"(?:`(?:[^`]|``)+`|\w+): |[<>]"
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"
_TURN = r"(?s)<\|(.*?)\|>\n(.*?)</s>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def fields_of(record: str) -> Column:
    """The schema of a JSON text.  The strings in a large one are emptied first; that leaves
    its fields as they are."""
    emptied = F.regexp_replace(record, _NAME_OR_TEXT, "$1$2$3")
    return F.schema_of_variant(F.try_parse_json(F.when(F.length(record) > LARGE_RECORD, emptied).otherwise(F.col(record))))


def paths_in(schema: Column, known: list[str]) -> Column:
    """Which of the ``known`` paths a schema has, in its order."""
    outer = lambda done: F.element_at(done["outer"], -1)

    def step(done: Column, token: Column) -> Column:
        path = F.concat_ws(".", outer(done), F.substring_index(token, ": ", 1))
        return (F.when(token == "<", F.struct(F.concat(done["outer"], F.array(done["last"])).alias("outer"), done["last"].alias("last"), done["found"].alias("found")))
                .when(token == ">", F.struct(F.slice(done["outer"], 1, F.size(done["outer"]) - 1).alias("outer"), done["last"].alias("last"), done["found"].alias("found")))
                .otherwise(F.struct(done["outer"].alias("outer"), path.alias("last"), F.when(
                    path.isin(known), F.concat(done["found"], F.array(path))).otherwise(done["found"]).alias("found"))))

    nowhere = F.lit(None).cast("string")
    start = F.struct(F.array(nowhere).alias("outer"), nowhere.alias("last"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(F.regexp_extract_all(schema, F.lit(_NAME_OR_BRACKET), F.lit(0)), start, step, lambda done: done["found"])


def canonical_turns(records: DataFrame) -> DataFrame:
    """Replaces ``record`` (JSON) by ``turns``, an array of (role, text), and ``layout``.

    ``layout`` is the hash of the paths of the record's fields; paths that no layout uses do
    not count.  A record that is null, not JSON or of no known layout has null turns.  A null
    role or text is empty.  Roles keep their names, apart from the synonyms in ``ROLES``.
    """
    known = sorted({path for layout in LAYOUTS for path in layout.paths.split()})
    paths = F.array_join(paths_in(fields_of("record"), known), " ")
    parsed = records.withColumn("layout", F.xxhash64(paths))
    turns = F.lit(None).cast(TURNS)
    for i, layout in enumerate(LAYOUTS):
        fits = F.col("layout") == F.xxhash64(F.lit(layout.paths))
        parsed = parsed.withColumn(f"_v{i}", F.when(fits, F.from_json("record", layout.schema, READ_OPTIONS)))
        turns = F.when(fits, F.expr(layout.turns.replace("v.", f"_v{i}."))).otherwise(turns)
    role = lambda x: F.coalesce(*[F.when(x == a, F.lit(b)) for a, b in ROLES.items()], x, F.lit(""))
    return parsed.withColumn("turns", turns).withColumn("turns", F.transform("turns", lambda x: F.struct(
        role(x["role"]).alias("role"), F.coalesce(x["text"], F.lit("")).alias("text")))).drop("record", *[f"_v{i}" for i in range(len(LAYOUTS))])


def _blocks(items: Column) -> Column:
    """An array cut into blocks, about as many as a block has items.  Work that grows with the
    square of the items stays small when it is done by block and then for all blocks."""
    size = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size), lambda i: F.slice(items, i, size))


def formatted(turns: DataFrame) -> DataFrame:
    """Adds ``formatted``, the text to train on, and ``loss``: where the assistant's texts
    stand in it, as an array of (start, end) in code points, the end exclusive."""
    part = lambda x: F.struct(
        F.concat(F.lit("<|"), escaped_role(x["role"]), F.lit("|>\n")).alias("head"), escaped(x["text"]).alias("body"),
        (x["role"] == "assistant").alias("learned"))
    size = lambda x: F.length(x).cast("long")
    sizes = F.transform("_parts", lambda x: F.struct(size(x["head"]).alias("head"), size(x["body"]).alias("body"), x["learned"].alias("learned")))
    moved = lambda spans, by: F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end")))
    nothing = lambda kind: F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind).alias("loss"))
    in_block = lambda block: F.aggregate(
        block, nothing("array<struct<start: bigint, end: bigint>>"),
        lambda done, x: F.struct(
            (done["at"] + x["head"] + x["body"] + 5).alias("at"),
            F.when(x["learned"], F.concat(done["loss"], F.array(F.struct(
                (done["at"] + x["head"]).alias("start"), (done["at"] + x["head"] + x["body"]).alias("end"))))
            ).otherwise(done["loss"]).alias("loss")))
    spans = F.aggregate(
        F.transform(_blocks(F.col("_sizes")), in_block), nothing("array<array<struct<start: bigint, end: bigint>>>"),
        lambda done, block: F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["loss"], F.array(moved(block["loss"], done["at"]))).alias("loss")),
        lambda done: F.flatten(done["loss"]))
    return turns.withColumn("_parts", F.transform("turns", part)).withColumn("_sizes", sizes).withColumns({
        "formatted": F.array_join(F.transform("_parts", lambda x: F.concat(x["head"], x["body"], F.lit("</s>\n"))), ""),
        "loss": spans}).drop("_parts", "_sizes")


def escaped_role(role: Column) -> Column:
    return F.regexp_replace(role, r"\|(\\*)>", r"|\\$1>")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    group = lambda i: F.regexp_extract_all(text, F.lit(_TURN), F.lit(i))
    return F.zip_with(group(1), group(2), lambda role, body: F.struct(
        F.regexp_replace(role, r"\|\\(\\*)>", r"|$1>").alias("role"), unescaped(body).alias("text")))


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    cut = lambda whole, start, end: F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))
    first = lambda spans: F.get(spans, F.lit(0))["start"]
    blocks = F.transform(_blocks(loss), lambda spans: F.struct(
        spans.alias("spans"), first(spans).alias("at"), cut(text, first(spans), F.get(spans, F.size(spans) - 1)["end"]).alias("text")))
    return F.array_join(F.transform(blocks, lambda block: F.array_join(F.transform(
        block["spans"], lambda s: unescaped(cut(block["text"], s["start"] - block["at"], s["end"] - block["at"]))), "")), "")


def message_records(turns: DataFrame) -> DataFrame:
    """One record per conversation (``conv_id``, ``record``) from a table with a row per turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by their
    number; repeated numbers all stay, ordered by role and text.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(message)), lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content")))
    return turns.groupBy("conv_id").agg(messages.alias("messages")).select("conv_id", F.to_json(F.struct("messages")).alias("record"))


def format_chats(records: DataFrame) -> DataFrame:
    """Canonical turns, formatted text and loss mask of every record; see the functions above.

    Columns other than ``record`` pass through; those named ``turns``, ``layout``,
    ``formatted`` or ``loss`` are replaced.
    """
    return formatted(canonical_turns(records.drop("turns", "layout", "formatted", "loss", "v")))

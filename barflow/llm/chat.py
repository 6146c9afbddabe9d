"""Chat records of any known layout as canonical turns, and turns as training text.

A record is a JSON object. Each mapping says where roles and texts lie, and has a
fingerprint: the hash of the paths it needs. It fits a record whose fields on those
paths hash to the same. Other fields do not count, so extra columns do no harm, also
where another mapping knows their names. If several fit, a list of turns goes before
single fields, then the mapping with more paths.

Formatted text marks each turn as ``<|im_start|>role\\ntext<|im_end|>\\n``. Strings
in a role or text that a chat template could take for control get one backslash
after their first character. Those that have backslashes there get one more. Removing
one backslash therefore restores every text exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Where turns lie: a list field and the role and text fields in its items, or fixed roles by field.
LAYOUTS = {
    "turn": {"turns": [("role", "text")]},
    "turn_content": {"turns": [("role", "content")]},
    "messages": {"each": "messages", "turns": [("role", "content")]},
    "conversations": {"each": "conversations", "turns": [("from", "value")]},
    "prompt_completion": {"fields": [("user", ["prompt"]), ("assistant", ["completion"])]},
    "prompt_response": {"fields": [("user", ["prompt"]), ("assistant", ["response"])]},
    "question_answer": {"fields": [("user", ["question"]), ("assistant", ["answer"])]},
    "instruction": {"fields": [("user", ["instruction"]), ("assistant", ["output"])]},
    "instruction_input": {"fields": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
    "system_prompt_response": {"fields": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]},
}
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "turn_no int, role string, text string, layout string"
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>>"
ESCAPE = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
RESTORE = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.S)
TRAINED_ROLE = "assistant"


def layout_paths(layout: dict) -> set[str]:
    if "fields" in layout:
        return {name for _, names in layout["fields"] for name in names}
    prefix = f"{layout['each']}[]." if "each" in layout else ""
    return {prefix + name for pair in layout["turns"] for name in pair}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()


# (name, paths, fingerprint), the mapping to prefer first.
MAPPINGS = [(name, layout_paths(layout), fingerprint(layout_paths(layout))) for name, layout in
            sorted(LAYOUTS.items(), key=lambda item: ("each" not in item[1], -len(layout_paths(item[1]))))]
KNOWN_PATHS = frozenset().union(*map(layout_paths, LAYOUTS.values()))


@lru_cache(4096)
def fitting_layout(paths: frozenset[str]) -> str:
    """The layout of a record with these known paths."""
    return next((name for name, own, print_ in MAPPINGS if fingerprint(own & paths) == print_), "unknown")


def field_paths(value, prefix: str = "") -> Iterator[str]:
    """The paths of all leaves; list items share the path ``name[]``."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{prefix}.{name}" if prefix else name)
    elif isinstance(value, list) and text_parts(value) is None:
        for inner in value:
            yield from field_paths(inner, f"{prefix}[]")
    else:
        yield prefix


def text_parts(value) -> str | None:
    """The text of a message given as a list of parts; None if the value is no such list."""
    parts = value if isinstance(value, list) else []
    if not parts or not all(isinstance(p, dict) and p.get("type") == "text" and isinstance(p.get("text"), str) for p in parts):
        return None
    return "".join(p["text"] for p in parts)


def as_text(value) -> str:
    parts = text_parts(value)
    if parts is not None:
        return parts
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def record_turns(record: str | None) -> list[tuple[int, str | None, str | None, str]]:
    """Turns of a JSON record as (number, role, text, layout); one row of nulls if no mapping fits.

    Neither does a record fit that is nested too deeply to read, has a turn without fields, or half a surrogate pair.
    """
    try:
        value = json.loads(record or "null")
        turns = mapped_turns(value, fitting_layout(KNOWN_PATHS.intersection(field_paths(value))))
        "".join(part for turn in turns for part in turn[1:3]).encode()
        return turns
    except (ValueError, RecursionError, AttributeError, KeyError):
        return [(0, None, None, "unknown")]


def mapped_turns(value, name: str) -> list[tuple[int, str, str, str]]:
    """The turns of a record that has the named layout; raises a KeyError for an unknown one."""
    layout = LAYOUTS[name]
    if "fields" in layout:
        pairs = [(role, "\n".join(filter(None, (as_text(value.get(n)) for n in names)))) for role, names in layout["fields"]]
    else:
        items = value[layout["each"]] if "each" in layout else [value]
        pairs = [(as_text(item.get(r)), as_text(item.get(t))) for item in items for r, t in layout["turns"]]
    return [(i, ROLE_NAMES.get(role, role), text, name) for i, (role, text) in enumerate(pairs)]


def canonical_turns(records: DataFrame, keys: list[str], record: str = "record") -> DataFrame:
    """(keys..., turn_no, role, text, layout) for JSON records.

    A null role or text is empty. A record of no known layout, a broken one or a
    null gives one row with layout ``unknown`` and null role and text.
    """
    kinds = {f.name: f.dataType.simpleString() for f in records.schema}
    schema = ", ".join(f"`{k}` {kinds[k]}" for k in keys) + ", " + TURNS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [record_turns(r) for r in batch[record].to_pylist()]
            source = pa.array([i for i, own in enumerate(turns) for _ in own], pa.int64())
            columns = list(zip(*(turn for own in turns for turn in own))) or [()] * 4
            kinds = [pa.int32(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch[k].take(source) for k in keys] + [pa.array(c, t) for c, t in zip(columns, kinds)],
                [*keys, "turn_no", "role", "text", "layout"])

    return records.select(*keys, record).mapInArrow(run, schema)


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def restore(text: str) -> str:
    return RESTORE.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn's training text, and the span of it that the model is trained on (empty but for the assistant)."""
    head = f"<|im_start|>{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n"
    body = escape(text)
    start = len(head)
    return f"{head}{body}<|im_end|>\n", start, start + len(body) * (role == TRAINED_ROLE)


def parse_turn(formatted: str) -> tuple[str, str]:
    role, text = TURN.fullmatch(formatted).groups()
    return json.loads(f'"{restore(role)}"'), restore(text)


def format_turns(turns: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """Training text per turn, in order within each conversation: ``piece_no``, ``formatted``, ``loss_start``, ``loss_end``.

    A conversation's text is its pieces joined in order. Pieces stay apart, so a
    conversation of any length fits. Rows of unknown layout are left out.
    Conversations are dealt to tasks by their key and lie there in order.
    """
    kind = dict(turns.dtypes)[conversation]
    schema = f"`{conversation}` {kind}, piece_no long, formatted string, loss_start int, loss_end int"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, number = object(), 0
        for batch in batches:
            rows = []
            for key, role, text in zip(*(batch[c].to_pylist() for c in (conversation, "role", "text"))):
                number = number + 1 if key == last else 0
                last = key
                rows.append((number, *format_turn(role, text)))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch[conversation], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32())))],
                [conversation, "piece_no", "formatted", "loss_start", "loss_end"])

    known = turns.where(F.col("role").isNotNull())
    placed = known.repartition(conversation).sortWithinPartitions(conversation, *order, "role", "text")
    return placed.select(conversation, "role", "text").mapInArrow(run, schema)


def conversation_digests(formatted: DataFrame, conversation: str) -> DataFrame:
    """Parse formatted pieces back and digest each conversation's turns and trained texts, a piece at a time."""
    kind = dict(formatted.dtypes)[conversation]
    schema = (f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        key, state, done, key_type = None, None, [], None

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], key_type), *(pa.array(c, t) for c, t in zip(columns[1:], kinds))], names)

        def result():
            n, turns, chars, loss, total = state
            return key, n, turns.hexdigest(), chars, loss.hexdigest(), total

        for batch in batches:
            key_type = batch[conversation].type
            for k, text, start, end in zip(*(batch[c].to_pylist() for c in (conversation, "formatted", "loss_start", "loss_end"))):
                if state is None or k != key:
                    if state is not None:
                        done.append(result())
                    key, state = k, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = parse_turn(text)
                state[0] += 1
                state[1].update(f"{role}\n{content}\n".encode())
                trained = restore(text[start:end])
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(text)
            if done:
                yield flush()
        if state is not None:
            done.append(result())
            yield flush()

    placed = formatted.repartition(conversation).sortWithinPartitions(conversation, "piece_no")
    return placed.mapInArrow(run, schema)

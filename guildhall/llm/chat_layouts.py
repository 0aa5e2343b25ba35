"""Normalize chat records of different layouts into a list of turns, using only built-in Spark functions.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``, restricted to
the paths that some layout declares. Each layout declares where its turns are stored, and both its
fingerprints and its parsing expression are derived from that. The fingerprint selects the expression.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_PATH_SEPARATOR = "\n"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. Its text is the non-empty fields joined by blank lines."""

    role: str
    required: Sequence[str] = ()
    optional: Sequence[str] = ()

    def shapes(self) -> list[set[str]]:
        """Return the sets of field paths that a record may have for this part."""
        return [{*self.required, *subset} for subset in _powerset(self.optional)]

    def read(self, record: Column) -> Column:
        """Return an array containing the turn, or an empty array if the turn is optional and has no text."""
        texts = (
            nullif(_get_variant_field(record, path, "string"), lit(""))
            for path in (*self.required, *self.optional)
        )
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", *texts)))
        return (
            turns if self.required else F.filter(turns, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class TurnList:
    """An array with one turn per element. A text may be a list of parts if ``part_text`` names their text field."""

    path: str
    role: str
    text: str
    part_text: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[set[str]]:
        """Return the sets of field paths that a record may have for this part."""
        text_paths = (
            [self.text, f"{self.text}[].{self.part_text}"]
            if self.part_text
            else [self.text]
        )
        return [
            {f"{self.path}[].{name}" for name in (self.role, *subset)}
            for subset in _powerset(text_paths)
            if subset
        ]

    def read(self, record: Column) -> Column:
        """Extract the array of turns from a record."""
        return transform(
            _get_variant_field(record, self.path, "array<variant>"),
            lambda element: self._read_one(element),
        )

    def _read_one(self, element: Column) -> Column:
        role = _get_variant_field(element, self.role, "string")
        text = _get_variant_field(element, self.text, "string")
        if self.part_text:
            parts = _get_variant_field(element, self.text, "array<variant>")
            text = coalesce(
                array_join(
                    transform(
                        parts, lambda p: _get_variant_field(p, self.part_text, "string")
                    ),
                    "",
                ),
                text,
            )
        return _make_turn(coalesce(_map_lookup(role, self.role_names), role), text)


@dataclass(frozen=True)
class Layout:
    """A conversation format: its parts in order, plus fields of other layouts that are allowed but ignored."""

    name: str
    parts: Sequence[Turn | TurnList]
    ignored: Sequence[str] = ()

    def shapes(self) -> list[set[str]]:
        """Return every set of known field paths that a record of this layout may have."""
        choices = product(
            _powerset(self.ignored), *(part.shapes() for part in self.parts)
        )
        return [set().union(*choice) for choice in choices]


_SYSTEM = Turn("system", optional=["system"])

# Layouts commonly used by public instruction and chat datasets.
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM, TurnList("messages", "role", "content", part_text="text")],
        ignored=["prompt"],
    ),
    Layout(
        "conversations",
        [
            _SYSTEM,
            TurnList(
                "conversations",
                "from",
                "value",
                role_names={"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    Layout(
        "instruction_output",
        [
            _SYSTEM,
            Turn("user", ["instruction"], ["input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "instruction_response",
        [
            _SYSTEM,
            Turn("user", ["instruction"], ["context"]),
            Turn("assistant", ["response"]),
        ],
    ),
    Layout(
        "prompt_completion",
        [_SYSTEM, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "prompt_response",
        [_SYSTEM, Turn("user", ["prompt"]), Turn("assistant", ["response"])],
    ),
    Layout(
        "question_answer",
        [
            _SYSTEM,
            Turn("user", ["question"], ["context"]),
            Turn("assistant", ["answer"]),
        ],
    ),
)


def parse_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the ``fingerprint``, ``layout`` and ``turns`` for each ``conv_id`` and JSON ``record``.

    A turn has a ``role`` and a ``text``; nulls in either become empty strings. Fields that no layout
    declares are ignored. A record that is null, is invalid JSON, or matches no layout gets a null
    layout and null turns; group those by fingerprint to find missing layouts. There is one output
    row per input row, even if its id is null or duplicated.
    """
    layout_by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for shape in layout.shapes():
            fingerprint = sha256(
                _PATH_SEPARATOR.join(sorted(shape)).encode()
            ).hexdigest()
            if (
                layout_by_fingerprint.setdefault(fingerprint, layout.name)
                != layout.name
            ):
                raise ValueError(
                    f"{layout.name} and {layout_by_fingerprint[fingerprint]} both claim the fields {sorted(shape)}"
                )
    known_paths = sorted(
        {path for layout in layouts for shape in layout.shapes() for path in shape}
    )
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    paths = array_intersect(
        lit(known_paths), extract_field_paths(col("record"), max_depth)
    )

    turn_exprs = (
        when(
            col("layout") == layout.name,
            concat(*(part.read(col("record")) for part in layout.parts)),
        )
        for layout in layouts
    )
    return (
        records.select("conv_id", try_parse_json("record").alias("record"))
        .withColumn(
            "fingerprint", sha2(array_join(sort_array(paths), _PATH_SEPARATOR), 256)
        )
        .withColumn("layout", _map_lookup(col("fingerprint"), layout_by_fingerprint))
        .select(
            "conv_id", "fingerprint", "layout", coalesce(*turn_exprs).alias("turns")
        )
    )


def extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return the distinct leaf paths of a variant, traversing up to ``max_depth`` levels of objects and arrays."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string,variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                elements,
                lambda element: make_node(concat_ws("", path, lit("[]")), element),
            ),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = flatten(transform(nodes, expand_node))
    return array_distinct(nodes["path"])


def _powerset(paths: Sequence[str]) -> Iterable[tuple[str, ...]]:
    return (
        subset for size in range(len(paths) + 1) for subset in combinations(paths, size)
    )


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col.cast("map<string,string>"), key)

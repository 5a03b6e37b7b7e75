"""Small test corpora. All words, languages and noise are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ru mi to sen ha yo ki na shi wa ne".split(),
    "south": "bél ço dra vue gno pli zé mou fla quí esp lio".split(),
    "east": "да ни ко стр ве лю жи по мы ра ть че".split(),
}
# Edge cases for word splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "One  two\nthree",
    "123 456",
    "a\xa0b c d\x85 e\x1c f",
    "ÉCOLE école İstanbul é 中文 😀",
    "\x00nul\x00 <|endoftext|> it's.\n\n\nend ",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """score kept key node size component component_id block tokens shingle position shard content start
    end section fault state segments prediction rejected row draw stratum vector digest pool serial offset""".split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate sentences of random words."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(rng.randint(5, 14), num_words)
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).rstrip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions and an extra column for each conflicting name not in the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return df.repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    return table(spark, "doc_id bigint, text string, lang string", rows)


def build_rows_with_edge_cases(
    texts: Iterable[str],
) -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows from `texts`, adding edge-case texts, a very long text, a null ID and a duplicate row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(9000, 90_000)]))
    return [
        *rows,
        (None, generate_text(9001, 30)),
        (-5, generate_text(9002, 30)),
        (-5, generate_text(9002, 30)),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

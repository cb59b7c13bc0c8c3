"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    id score Predicted held_out lang_pred label language digest content row size kept keep_id component host path rule
    verdict template leaf computed bitmap_word listed position positions target secrets decoded vector cell toxic a.b
""".split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es".split(),
    "de": "sch ung keit ei ch ü be ge lich ver zu".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate sentences of synthetic words from the language's syllables."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_whole_word_feature(word: str, term: str) -> float:
    """Return the reference kernel feature if `term` is `word` with two or more characters inserted, otherwise 0."""
    inserted = len(term) - len(word)
    return (
        0.64 ** (inserted - 2)
        if inserted >= 2 and re.fullmatch(f"{'.*'.join(word)}(.*{word[-1]})?", term)
        else 0.0
    )


def frame(spark, texts):
    """Create a documents DataFrame, using each text's index as its doc_id."""
    table = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(table))


def collect_sorted_by_id(df, *columns: str, key: str = "doc_id") -> list:
    """Collect values sorted by `key`, as scalars for a single column or tuples for several."""
    rows = sorted(
        df.select(key, *columns).toArrow().to_pylist(), key=lambda row: row[key]
    )
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def write_corpus(folder, extra_columns=(), **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted columns are null, and omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in sorted(set(extra_columns) - set(schema.names)):
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

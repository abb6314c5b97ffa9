"""Small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ren tas vu pe dor ish qué zö bal".split()

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = "key _key _KEY_ _found _row _record _copy _removed id line size score spans label lot a.b".split()


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng, n_words):
    sentences = (
        " ".join(words(rng, min(10, n_words - start))).capitalize() + "."
        for start in range(0, n_words, 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_edge_case_rows():
    """Return rows with null IDs and texts, blank and very long texts, duplicates, and one ID with two texts."""
    rng = Random(5)
    duplicate_text = generate_text(rng, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, generate_text(rng, 30_000)),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, generate_text(rng, 60)),
        (None, generate_text(rng, 70)),
        (None, None),
        (-(2**63), "x" * 50_000),
        (2**63 - 1, "İ ǅ 中文 😀 \x00 a b <|endoftext|> J̌."),
    ]


def make_documents_df(spark, rows, clashing=False):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in CLASHING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns))


def read_sample_rows(data_dir, table_name, *columns):
    values = (
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

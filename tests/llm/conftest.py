import pyarrow as pa
import pyarrow.parquet as pq
import pytest

FIRST_ADDED_ID = 2**40 - 2**40 % 50


@pytest.fixture(scope="session")
def corpus_rows(samples) -> dict[str, list[dict]]:
    """Return the sample corpus rows by table name, with synthetic edge-case rows appended."""
    table_names = ("documents", "labels", "embeddings", "pages")
    rows = {
        name: pq.read_table(samples / "sf0.01" / f"{name}.parquet").to_pylist()
        for name in table_names
    }
    longest_text = max((doc["text"] for doc in rows["documents"]), key=len)
    vector = rows["embeddings"][1]["embedding"]
    html = rows["pages"][0]["html"]

    texts = [
        None,
        "",
        "\n \t",
        "1234 ...",
        "It's İ ΟΣ é <|endoftext|> 漢",
        longest_text.replace(" ", " \x0b"),
    ]
    vectors = [
        vector,
        None,
        [0.0] * 64,
        [None] * 64,
        [float("nan")] * 64,
        [x + 0.01 for x in vector],
    ]
    edge_cases = {
        "documents": ("doc_id", "text", texts),
        "embeddings": ("vec_id", "embedding", vectors),
        "pages": (
            "page_id",
            "html",
            [None, "", html, html, "<p>small</p>", "<p>small</p>"],
        ),
    }
    for name, (id_column, value_column, values) in edge_cases.items():
        rows[name] += [
            {id_column: n, value_column: value}
            for n, value in enumerate(values, FIRST_ADDED_ID)
        ]
    return rows


@pytest.fixture(scope="session")
def corpus_dir(samples, corpus_rows, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in corpus_rows.items():
        schema = pq.read_schema(samples / "sf0.01" / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)

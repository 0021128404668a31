import random

from tests.comparison import assert_same_rows
from tests.llm.brute_force import remove_repeated_lines
from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns
from tillstream.llm.line_dedup import drop_repeated_lines

FOOTER = "All rights are reserved here"


def test_keeps_duplicate_line_only_in_document_with_largest_id(spark):
    rows = [
        (1, f"one\n{FOOTER}\n"),
        (3, f"{FOOTER}\nthree\n{FOOTER}"),
        (2, f"\t{FOOTER.upper()} \r"),
    ]
    expected = [(1, "one\n", 3, 1), (2, "", 1, 1), (3, rows[1][1], 3, 0)]
    assert_same_rows(drop_repeated_lines(documents(spark, rows)).collect(), expected)


def test_boundary_lines_and_edge_cases_match_brute_force_with_clashing_columns(spark):
    lines = [
        FOOTER,
        "x" * 19,
        "y" * 20,
        "😀" * 19,
        "😀" * 20,
        "É" * 20 + "A",
        "É" * 20 + "a",
        "é" * 20 + "a",
        "",
        " ",
    ]
    lines += [
        f"\x0b{'z' * 19}\f",
        f" {FOOTER}",
        *(f"a line that few documents hold, {n}" for n in range(40)),
    ]
    rng = random.Random(0)
    rows = [
        (n, "\n".join(rng.choices(lines, k=4))) for n in range(-5, 35)
    ] + edge_case_rows(100, FOOTER)
    rows += [
        (200, "held twice by one id only"),
        (200, "held twice by one id only"),
        (201, "held twice by one id only"),
    ]

    result = drop_repeated_lines(with_clashing_columns(documents(spark, rows)))
    expected = [(*row, "mine") for row in remove_repeated_lines(rows)]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped", "text_hash").collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_physical_plan_has_no_python_operators(spark, monkeypatch, capsys):
    monkeypatch.setattr("tillstream.llm.line_dedup.store", lambda df: df)
    drop_repeated_lines(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and not [
        keyword for keyword in ("Python", "Arrow", "Pandas", "RDD") if keyword in plan
    ]

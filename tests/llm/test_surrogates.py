"""Tests that surrogates preserve entity type, format and identity. All PII here is synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gridledger.llm.entities import (
    PREFILTER_PATTERN,
    NAME_GROUPS,
    find_mentions,
    format_surrogate,
    generate_surrogate,
)
from gridledger.llm.surrogates import (
    KEY_SETTING,
    assign_surrogates,
    pseudonymised_documents,
    replace_personal_data,
)
from gridledger.llm.tasks import read_table
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

SYNTHETIC_PII = [
    ("email", "Kim.Doe7@mail.example.com"),
    ("email", "почта@пример.example"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0199"),
    ("phone", "+44 20 7946 0123"),
    ("card", "4000 0000 0000 0002"),
    ("card", "4000123412341234"),
    ("iban", "DE36 0000 0000 0000 0000 00"),
    ("ssn", "000-12-3456"),
    ("ipv4", "192.0.2.44"),
    ("ipv6", "2001:db8::ff00:42"),
    ("access_key", "AKIA" + "MADEUP00" * 2),
    ("access_key", "github_pat_" + "MadeUp_" * 4),
    ("access_key", "sk_live_" + "MadeUp" * 4),
    ("access_key", "eyJ" + ".".join(["MadeUpPart"] * 3)),
]
CLEAN_TEXTS = [
    "Version 2.0.1 of 3.14159 came on 2024-05-06 at 12:30:45, see 1.2.3.4.5 or 999.1.1.1.",
    "The secret: nothing. The Apache License; a token of thanks @ home.",
    "AB12 3456 7890 is no account",
]


def replaced(spark, texts, key="a made-up key"):
    result_df = replace_personal_data(documents(spark, list(enumerate(texts))), key)
    return [text for _, text in collect_sorted_tuples(result_df, "doc_id", "text")]


def shape(text):
    for char_class, placeholder in [
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ]:
        text = re.sub(char_class, placeholder, text)
    return text


def test_surrogates_preserve_entity_type_and_format(spark):
    results = replaced(
        spark, [f"see {original}, then" for _, original in SYNTHETIC_PII] + CLEAN_TEXTS
    )
    assert results[len(SYNTHETIC_PII) :] == CLEAN_TEXTS
    for (kind, original), text in zip(SYNTHETIC_PII, results, strict=False):
        assert original not in text
        assert [mention[:3] for mention in find_mentions(text)] == [
            (4, 4 + len(original), kind)
        ]
        assert kind == "ipv6" or shape(text) == shape(f"see {original}, then")


def test_replaces_secret_values_and_preserves_labels(spark):
    (text,) = replaced(
        spark, ['db_password=0123abcd. token = "Made-Up-9" secret: hunter22']
    )
    assert re.fullmatch(r"db_password=[0-9a-f]{8}\. token = .* secret: .*", text)
    assert shape(text).endswith('"Aaaa-Aa-9" aaaaaa: aaaaaa99')
    assert not re.search("0123abcd|Made-Up|hunter", text)


def test_detects_adjacent_entities_separately():
    kinds, values = zip(
        *(sample for sample in SYNTHETIC_PII if not sample[1].startswith("+44")),
        strict=True,
    )
    assert tuple(mention.kind for mention in find_mentions(" ".join(values))) == kinds


def test_detects_card_number_inside_invalid_iban():
    assert [mention[:3] for mention in find_mentions("AB12 4000123412341234")] == [
        (5, 21, "card")
    ]


def test_entity_gets_same_surrogate_across_formats(spark):
    texts = ["+1 (202) 555-0143 Kim@example.com", "202-555-0143 kim@example.com"]
    first, second = (re.sub(r"\W", "", text).lower() for text in replaced(spark, texts))
    assert first == "1" + second


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Quellam met John Quellam",
        "Ms Quellam",
        "Anna Borvik ; Borvik ; Anna",
    ]
    texts += [
        "Ольга Зубрилова",
        "Νίκος Φανταστικος",
        "Mrs Zelmin Borvik",
        "Borvik alone",
    ]
    couple, titled, repeated, russian, greek, unlisted, surname_only = map(
        str.split, replaced(spark, texts)
    )
    assert couple[1] == couple[4] == titled[1] != "Quellam"
    assert (repeated[1], repeated[0]) == (repeated[3], repeated[5]) and repeated[
        1
    ] == unlisted[2] != "Borvik"
    originals = ["maria", "john", "anna", "ольга", "νίκος"]
    for old, new in zip(
        originals, [*couple[::3], repeated[0], russian[0], greek[0]], strict=True
    ):
        assert (
            new.istitle()
            and new.lower() != old
            and NAME_GROUPS[new.lower()] == NAME_GROUPS[old]
        )
    assert re.fullmatch("[А-Я][а-я]{5}ова", russian[1]) and re.fullmatch(
        "[Α-Ω][α-ω]+ος", greek[1]
    )
    assert unlisted[1].endswith("a")
    assert surname_only == ["Borvik", "alone"]


def test_surrogates_are_deterministic_per_key(spark):
    texts = ["kim@example.com"]
    with support.settings(spark, {KEY_SETTING: "one"}):
        assert (
            replaced(spark, texts, None)
            == replaced(spark, [*texts, "192.0.2.1"], "one")[:1]
        )
    assert replaced(spark, texts, "one") != replaced(spark, texts, "two")
    assert replaced(spark, texts, None) == replaced(spark, texts, None)


def test_surrogates_are_unique_and_exclude_real_values_when_format_is_exhausted(spark):
    values = [f"---{digit}" for digit in range(10)] + [
        f"--{number}" for number in range(10, 50)
    ]
    rows = [("secret", value, "unknown") for value in values]
    entities_df = spark.createDataFrame(
        rows, "kind string, value string, gender string"
    )
    surrogates = dict(
        collect_sorted_tuples(
            assign_surrogates(entities_df, "a made-up key"), "value", "surrogate"
        )
    )
    assert surrogates.keys() == set(values)
    assert len(set(surrogates.values()) - set(values)) == len(values)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [value for _, value in SYNTHETIC_PII]
            + ["pwd=", "Dr. ", "Anna ", "Éa", *" .-_İß字²("]
        )
        | st.text(max_size=3)
    ).map("".join),
    st.integers(0, 20),
)
def test_every_mention_passes_prefilter_and_can_be_replaced(text, attempt):
    previous_end = 0
    for start, end, kind, value, gender in find_mentions(text):
        assert previous_end <= start < end and re.search(PREFILTER_PATTERN, text)
        assert format_surrogate(
            text[start:end],
            kind,
            generate_surrogate(b"key", kind, value, gender, attempt),
        )
        previous_end = end


def test_handles_edge_case_rows(spark):
    clean_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_tuples(
        replace_personal_data(clean_df)
    ) == collect_sorted_tuples(clean_df)
    assert records(replace_personal_data(documents(spark, []))) == []

    long_text = generate_text(1, 200_000)
    df = documents(
        spark,
        [*[(None, "Anna Borvik")] * 2, (1, f"{long_text} Anna Borvik"), (1, "none")],
    )
    first, second, *others = collect_sorted_tuples(
        replace_personal_data(with_conflicting_columns(df), "key"), *df.columns
    )
    assert first == second and first[1] != "Anna Borvik"
    assert {row[1] for row in others} == {"none", f"{long_text} {first[1]}"}
    assert all(row[4] == len(row[1]) for row in [first, *others])


def test_pseudonymised_documents_changes_only_pii(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    original_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text AS original"
    )
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+(?:\.\d+){3}|AKIA\w+|\b[0-9a-fA-F]{18,}"
    )
    changed_count = 0
    for row in records(
        pseudonymised_documents(spark, data_dir).join(original_df, "doc_id")
    ):
        assert (row["text"] == row["original"]) == (row["n_replaced"] == 0)
        if re.search(r"\d|AKIA", row["original"]):
            assert not [
                value
                for value in pii_pattern.findall(row["original"])
                if value in row["text"]
            ]
            assert pii_pattern.sub("", row["text"]) == pii_pattern.sub(
                "", row["original"]
            )
        changed_count += row["n_replaced"] > 0
    assert changed_count > 100

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tripyard.functions.text import clean_name


def python_clean(s):
    """Independent statement of the cleaning rule for comparison."""
    s = regex.sub(r"\s+", " ", s).strip(" ")

    def cap(word):
        head = word[:1].upper()
        return (head if len(head) == 1 else word[:1]) + word[1:].lower()

    return regex.sub(r"[\p{L}\p{M}\p{N}]+", lambda m: cap(m.group(0)), s)


def clean_all(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    return [r[0] for r in df.select(clean_name("n")).collect()]


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    got = clean_all(spark, ["o'neil mary-JANE", "zoë", "  ramesh \t\t SHRESTHA ", "abc123DEF x2Y", None])
    assert got == ["O'Neil Mary-Jane", "Zoë", "Ramesh Shrestha", "Abc123def X2y", None]


def test_unicode_spaces_collapse(spark):
    assert clean_all(spark, ["anita  rai", "hari　 k"]) == ["Anita Rai", "Hari K"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aBzÉé ß'-\t1.", min_size=0, max_size=12), min_size=1, max_size=20))
def test_matches_rule_and_is_idempotent(spark, values):
    once = clean_all(spark, values)
    assert once == [python_clean(v) for v in values]
    assert clean_all(spark, once) == once

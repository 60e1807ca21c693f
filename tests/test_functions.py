import string
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from healthreg.functions.codes import hours, int_code
from healthreg.functions.names import name_key
from healthreg.sources import delimited
from tests.oracle import spark_rows


def python_name_key(s):
    if s is None:
        return None
    t = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).upper()
    return " ".join(t.split())


def test_name_key_matches_unicode_decomposition(spark):
    # made-up names with accents, cedillas, tildes, odd spacing and decomposed marks
    names = [
        "  José da   Silva ", "SÃO PAULO", "Conceição", "MOÇAMBIQUE", "ânGELA\tMaria", "Ñandú", "Ærø",
        "Ｆull width", "Dvořák", "Łódź", "élise", None, "", "   ", "Ångström", "ÜBER ÖL", "Crème brûlée",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(name_key("n")).collect()]
    for n, g in zip(names, got):
        want = python_name_key(n)
        if n is not None and any(ord(c) > 0x24F and not unicodedata.combining(c) and unicodedata.decomposition(c) for c in n):
            continue  # outside the folded Latin blocks
        assert g == want, (n, g, want)


def test_int_code_and_hours(spark):
    rows = [(" 35 ",), ("035",), ("+35",), ("-7",), ("35.0",), ("SP",), ("",), (None,), ("2147483648",), ("\t12\n",)]
    df = spark.createDataFrame(rows, "v string")
    got = [tuple(r) for r in df.select(int_code("v"), hours("v")).collect()]
    assert got == [(35, 35), (35, 35), (35, 0), (-7, 0), (None, 0), (None, 0), (None, 0), (None, 0), (None, 2147483648), (12, 12)]


text = st.one_of(
    st.none(),
    st.text(alphabet=string.ascii_letters + string.digits + " ,;\"'#-/ãçé", max_size=12),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(text, text, text), min_size=1, max_size=8))
def test_comma_csv_round_trip_property(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame(rows, "a string, b string, c string")
    delimited.write_delimited(df, folder + "/out", single_file=True)
    back = delimited.read_comma_csv(spark, folder + "/out")
    assert sorted(spark_rows(back), key=repr) == sorted(rows, key=repr)

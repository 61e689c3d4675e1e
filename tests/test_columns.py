import pytest

from featurelab.functions.columns import check_columns, plain_name, quote
from featurelab.functions.stats import t_two_sided_p
from featurelab.operators.selection import goods_columns, slot_columns
from featurelab.plans.feature_plan import resolve_name
from featurelab.plans.picks import classify_name


def test_plain_names():
    assert plain_name("np.log1p(gold/kills)") == "log1p_gold_per_kills"
    assert plain_name("(gold*playtime)") == "gold_x_playtime"
    assert plain_name("np.sqrt(usegold/playtime)") == "sqrt_usegold_per_playtime"
    assert plain_name("getexp") == "getexp"


def test_quote_keeps_dots_and_backticks():
    assert quote("np.log1p(a/b)") == "`np.log1p(a/b)`"
    assert quote("a`b") == "`a``b`"


def test_slot_templates_replace_only_a_lone_n():
    assert slot_columns(["medal_n_level", "weapon_n"], 2) == [
        "medal_1_level", "weapon_1", "medal_2_level", "weapon_2"]
    assert slot_columns(["n_x", "x_n", "nx_n"], 1) == ["1_x", "x_1", "nx_1"]


def test_goods_names_first_then_prefix():
    assert goods_columns(["gold", "gem"]) == ["mygold", "getgold", "usegold", "mygem", "getgem", "usegem"]
    assert goods_columns(["gold"], ["My"]) == ["Mygold"]


def test_check_columns_names_the_problem(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x long, s string, X2 double")
    with pytest.raises(ValueError, match="'missing'"):
        check_columns(df, ["missing"])
    with pytest.raises(ValueError, match="'s'"):
        check_columns(df, ["s"], numeric=True)
    df2 = spark.createDataFrame([(1, 2)], "a long, b long")
    check_columns(df2, ["a", "b"], numeric=True)


def test_resolve_names_by_kind():
    cols = ["getgold", "kills", "playtime", "a.b"]
    assert classify_name("getgold", cols) == ("column", ["getgold"], None)
    assert classify_name("getgold/kills", cols) == ("ratio", ["getgold", "kills"], "divide")
    assert classify_name("(getgold*playtime)", cols) == ("product", ["getgold", "playtime"], "multiply")
    assert classify_name("np.log1p(getgold/kills)", cols) == ("transform", ["getgold/kills"], "log1p")
    assert classify_name("np.log1p(np.sqrt(getgold))", cols) == ("transform", ["np.sqrt(getgold)"], "log1p")
    assert classify_name("GETGOLD/kills", cols)[0] == "unknown"
    assert classify_name("nothere/kills", cols)[0] == "unknown"
    assert classify_name("a.b", cols)[0] == "column"
    assert resolve_name("np.cube(getgold)", cols) is None


def test_t_pvalue_closed_forms():
    import math
    for t in (0.3, 1.0, 2.5, 12.0):
        assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 / math.pi * math.atan(t), abs=1e-12)
        assert t_two_sided_p(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), abs=1e-12)
    assert t_two_sided_p(None, 3) is None
    assert t_two_sided_p(float("inf"), 3) == 0.0

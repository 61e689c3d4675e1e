import os

from featurelab.frame import FeatureFrame
from featurelab.sources.lines import distinct_lines
from featurelab.sources.tables import read_table

from fixtures import edge


def test_chain_on_the_edge_rows(spark):
    ff = (FeatureFrame.bind(edge(spark), ["row_id", "pid"], ["gold"], ["gold", "playtime", "kills"])
          .merge_base("gk", ["gold", "kills"], reducer="sum", remove_inputs=False)
          .add_partners([("gold", "kills"), ("gold", "playtime")])
          .engineer(functions=["log1p"]))
    assert ff.df.columns[:2] == ["row_id", "pid"]
    assert "gold/kills" in ff.df.columns and "np.log1p(gk)" in ff.df.columns
    players = ff.rollup("pid", ["sum", "count"])
    assert players.df.where("pid = 1").collect()[0]["sum_gold"] == 40
    top = ff.screen("gold", 10, level=1).collect()
    assert [r["pid"] for r in top] == [3, 1, 2]
    again = ff.replay(edge(spark), ["gold/kills", "(gold*playtime)"])
    assert again.columns == ["row_id", "pid", "gold/kills", "(gold*playtime)"]


def test_chain_on_log_lines(spark, small_dir):
    logs = read_table(spark, small_dir, "play_logs")
    lines = distinct_lines(logs, ["pid", "getgold", "getexp", "usegold", "kills", "playtime", "mygold"])
    ff = FeatureFrame.bind(lines, ["logid", "logdetailid", "pid"], ["getgold", "getexp"]).discover_partners(0.5)
    assert set(ff.partner_map) == {"getgold", "getexp"}
    wide = ff.engineer()
    assert len(wide.plan) >= 6
    assert wide.df.count() == lines.count()
    scaled = wide.rollup("pid", ["sum"]).scale("standard")
    assert scaled.df.count() > 0
    assert os.environ["TEST_DATA_DIR"]

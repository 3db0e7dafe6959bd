import pytest

from tripmill.workspace import warehouse_root


@pytest.mark.parametrize(
    "master, warehouse", [("local[4]", "file:/tmp/warehouse/"), ("yarn", "hdfs://names/warehouse"), ("spark://host:7077", "s3a://bucket/warehouse")]
)
def test_warehouse_stands_in_where_all_executors_reach_it(master, warehouse):
    assert warehouse_root(master, warehouse) == f"{warehouse.rstrip('/')}/_checkpoints"


@pytest.mark.parametrize("warehouse", ["file:/tmp/warehouse", "/tmp/warehouse", "spark-warehouse"])
def test_local_warehouse_is_refused_on_a_cluster(warehouse):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        warehouse_root("yarn", warehouse)

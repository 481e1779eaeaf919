import pytest
from quarry.sources.jdbc import read_options, write_options


def test_parallel_read_options_wrap_the_query():
    # made-up connection URL; nothing connects to it
    opts = read_options("jdbc:example://host/db", "SELECT * FROM sales WHERE price_paid >= 100", "sale_id", 1, 1000, 8)
    assert opts["dbtable"] == "(SELECT * FROM sales WHERE price_paid >= 100) q"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "sale_id", "1", "1000", "8")
    with pytest.raises(ValueError):
        read_options("jdbc:example://host/db", "SELECT 1", "id", 0, 1, 0)


def test_write_options_carry_declared_types():
    opts = write_options("jdbc:example://host/db", "sales", "price_paid DECIMAL(12,2)", batch_size=500)
    assert opts["createTableColumnTypes"] == "price_paid DECIMAL(12,2)"
    assert opts["batchsize"] == "500" and opts["dbtable"] == "sales"

from datetime import date

import pytest
from pricetide.warehouse.calendar import build_date_dimension
from tests.frames import rows_of


def test_date_dimension_rejects_range_too_large_to_broadcast(spark):
    with pytest.raises(ValueError):
        build_date_dimension(spark, date(1, 1, 1), date(9999, 12, 31))

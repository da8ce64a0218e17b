"""DataFrame -> DataFrame operators for orders, order reports and sensor readings."""

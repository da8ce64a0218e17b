"""Writers: catalog tables, day-partition replacement and JDBC tables."""

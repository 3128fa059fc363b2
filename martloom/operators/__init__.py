"""General-purpose DataFrame operators that tolerate extreme data skew, where one key holds most of the rows."""

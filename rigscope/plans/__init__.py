"""Jobs: one function per query, taking (spark, folder of tables) and
returning a DataFrame; and the reference SQL the tests compare them with."""

"""Operators that prepare text, web archives, chats and vectors as training data.

Every operator takes DataFrames and returns DataFrames; intermediate tables go to the
shared folder named by ``spark.checkpoint.dir``, so a lost executor costs only the work
since the last written table. Nothing else in the library imports this package.
"""

"""Jobs that read, write and compose operators: the table layer, loads, merges and refreshes."""

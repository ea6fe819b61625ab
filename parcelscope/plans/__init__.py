"""Jobs: each reads the delivery tables from a folder, builds the plan from the
operators and returns a DataFrame.  Jobs that write take an output folder, or
write under the session's shared folder when none is given."""

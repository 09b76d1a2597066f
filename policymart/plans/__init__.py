"""Insurance jobs and reports, with one package per subject area.

Each package's ``queries`` module runs its jobs with default parameters on a directory of input
tables. Jobs that write output use a new scratch database and return the data read back from it.
"""

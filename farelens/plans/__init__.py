"""Jobs over the fare tables: each takes a session and the folder holding the tables.

Each job reads only the tables it needs, expresses its work as one lazy plan
and returns a DataFrame; jobs whose purpose is to produce a table also write
it below the cluster's shared folder.  Where plain SQL can state a job's result,
the module keeps that SQL beside the job as a ``*_SQL`` constant.
"""

"""tessera: turn fragmented legacy survey tables into analysis-ready Spark tables.

Every operator is a ``DataFrame -> DataFrame`` transformation planned by Catalyst
and run by Spark. The subpackages split the work by role:

* ``functions`` -- column expressions (labels, number parsing, size text, names)
* ``operators`` -- generic relational building blocks (joins, pivots, rules, geometry)
* ``sources``   -- reading and writing tables and metric files
* ``plans``     -- the survey jobs: flattening, layout queries, profiling, comparison
* ``streaming`` -- incremental upsert of arriving unit versions
"""

__version__ = "0.1.0"

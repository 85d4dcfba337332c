"""leafline: Spark-native data jobs for a vertical farm.

The library turns the farm's raw tables -- crop samples, tray sensor packets,
leaf-camera inferences and reviews, the leaf-image archive with its embeddings,
classifier training logs and per-farm state documents -- into prepared feature
tables, image statistics, pseudo-labels, trained models, evaluation reports and
live sensor views.  Everything is expressed as DataFrame transformations so
that Spark plans, partitions and shuffles the work; Python runs inside tasks
only where pixels, small models or per-group state need it.

Layout:

* ``sources``   -- declared-schema readers, payload parsing, image decoding, sinks
* ``functions`` -- reusable Column expressions and small per-row helpers
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs over a folder of tables, one per report
* ``streaming`` -- Structured Streaming forms of the sensor and selection jobs
"""

__version__ = "0.1.0"

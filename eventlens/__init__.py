"""eventlens: sensor, login and text event analytics as composable Spark DataFrame jobs.

Every operator is a plain function from DataFrame to DataFrame, so jobs compose with
``df.transform``. Sources turn landed files, message topics and database tables into typed
rows; operators route, aggregate, window, audit lateness and detect alerts and patterns;
sinks publish results; ``eventlens.plans`` holds the named jobs built from them and
``eventlens.streaming`` their Structured Streaming forms.
"""

__version__ = "0.1.0"

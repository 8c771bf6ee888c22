"""Sources and sinks: table readers, landed responses and pages, files, request plans."""

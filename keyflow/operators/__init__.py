"""DataFrame operators over keyed records: de-duplication, keyed aggregates, ordered scans,
windows, joins and change-event handling."""

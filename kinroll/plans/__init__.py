"""End-to-end jobs that read inputs, apply operators, quarantine rejected rows and publish the results."""

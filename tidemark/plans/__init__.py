"""The reporting jobs: declared schemas and routes, the loads, and the reports over them."""

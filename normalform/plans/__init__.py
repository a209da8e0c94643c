"""Ready-made jobs and reports, composed from the operators.

A query here takes a session and a data folder and returns a DataFrame. One that writes also takes
`output`; without it, a new folder under the session's scratch root is used.
"""

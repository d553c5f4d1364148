"""Forms of the jobs whose inputs arrive continuously."""

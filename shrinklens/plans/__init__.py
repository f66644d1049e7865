"""Run plans: the shared relations of one run, sized joins, writers and refresh jobs."""

-- uses: buzz_restart_new_graph
SELECT viewer_id, reel_id, unique_friend_likes, if(run_no = 1, '', 'export-1') AS graph_version
FROM buzz_restart_new_graph

-- Object key and public URL of every stored image id (default bucket and region).
SELECT DISTINCT id, 'traffic_' || id || '.jpg' AS object_key,
       'https://fleet-cam-snaps.s3.ap-east-9.amazonaws.com/traffic_' || id || '.jpg' AS url
FROM snapshots

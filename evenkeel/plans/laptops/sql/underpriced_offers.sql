WITH offers AS ({{usable_offers}})
SELECT o.offer_id, o.sale_price, count(*) AS n_peers, avg(peer.sale_price) AS peer_avg_price
FROM offers AS o JOIN offers AS peer USING (make, model)
WHERE abs(o.proc_speed - peer.proc_speed) <= 0.100000001e0 AND o.offer_id != peer.offer_id
GROUP BY o.offer_id, o.sale_price
HAVING n_peers >= 10 AND 0.75e0 * peer_avg_price - o.sale_price > 1e-6
